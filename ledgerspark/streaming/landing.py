"""Load landing files as they arrive, each path exactly once.

The stream's own checkpoint records which landing files were read; the
ingest ledger records which paths were loaded.  Each micro-batch loads the
paths not yet in the ledger, so a batch retried after a stop, or a path
delivered again, adds nothing; raw rows are replaced per origin path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import landing as L
from ..plans.ingest import SUMMARY_SCHEMA, IngestLayout, ingest_files, read_ledger
from .sources import table_stream


def _first_delivery_per_path(files: DataFrame) -> DataFrame:
    # Rank on metadata only, then keep the winning records with their bytes.
    first = F.row_number().over(Window.partitionBy("arquivo_origem").orderBy("published_at", "archive_id"))
    winners = files.select("archive_id", "arquivo_origem", "published_at").withColumn("_r", first).filter("_r = 1")
    return files.join(winners.select("archive_id"), "archive_id", "left_semi")


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, layout: IngestLayout) -> None:
    """Load the not-yet-loaded paths of one micro-batch of delivery records."""
    files = L.landing_files(batch)
    ledger = read_ledger(spark, layout)
    if ledger is not None:
        files = files.join(L.successful_paths(ledger), "arquivo_origem", "left_anti")
    ingest_files(spark, _first_delivery_per_path(files), layout, drift=None, run_id=f"batch-{batch_id:08d}")


def landing_stream(
    spark: SparkSession,
    landing_path: str,
    layout: IngestLayout,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the landing stream."""
    stream = table_stream(spark, landing_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: load_batch(spark, df, bid, layout)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_files(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Rows loaded and rejected per (path, target) over all batches so far."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(layout.loads).select(
        "arquivo_origem", "tabela_destino", "linhas_carregadas", "linhas_rejeitadas"
    )
