"""Keep each filing's latest current lines up to date as statement lines stream in.

Every micro-batch adds one partition to the target: the current lines of the
highest version that it holds per source table, company and reference date.
Reading keeps the highest version over all partitions, so a higher version
replaces a filing's lines as soon as its batch is written, lines of the same
version accumulate, and lower ones are ignored, whatever the batch boundaries.

No batch rewrites another one's lines. A stop at any moment therefore loses
nothing: the stream repeats the unfinished batch, which replaces only its own
partition. The cost of a batch follows its own size, not that of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.normalize import current_period_lines, latest_version
from .sources import table_stream


def merge_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Add one micro-batch of raw statement lines to the target, or replace an earlier attempt of it."""
    latest_version(current_period_lines(batch)).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def upsert_stream(
    spark: SparkSession,
    lines_path: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the upsert stream from a folder of raw statement lines."""
    stream = table_stream(spark, lines_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, target)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, target: str, columns) -> DataFrame:
    """The lines of every filing's highest version so far."""
    return latest_version(spark.read.parquet(target)).select(*columns)
