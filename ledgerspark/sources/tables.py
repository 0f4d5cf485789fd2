"""Reading and replacing layer tables stored as Parquet directories.

A table that ``replace_table`` writes keeps each version in a folder of its own,
and a small file names the current one. Readers follow that file, so they see
the old rows or the new ones, never a mixture.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class MissingTableError(RuntimeError):
    """An input table a step needs does not exist."""


VERSIONS = "_versions"
CURRENT = "_current"


def _open(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _open(spark, path)
    return fs.exists(hpath)


def table_location(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the table's current rows; None if there is no table, or if its first version was never finished."""
    if _exists(spark, f"{path}/{CURRENT}"):
        hpath, fs = _open(spark, f"{path}/{CURRENT}")
        stream = fs.open(hpath)
        try:
            return f"{path}/{VERSIONS}/{stream.readLine()}"
        finally:
            stream.close()
    return path if _exists(spark, path) and not _exists(spark, f"{path}/{VERSIONS}") else None


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table exists at the path."""
    return table_location(spark, path) is not None


def read_table(spark: SparkSession, path: str, name: str | None = None, required_columns=()) -> DataFrame:
    """Scan a Parquet table after checking that it exists and has the columns.

    Raises ``MissingTableError`` naming the table instead of returning
    nothing, so a run with a missing input fails rather than reporting
    success.
    """
    name = name or path
    location = table_location(spark, path)
    if location is None:
        raise MissingTableError(f"input table {name} not found at {path}")
    df = spark.read.parquet(location)
    missing = [c for c in required_columns if c not in df.columns]
    if missing:
        raise MissingTableError(f"input table {name} lacks columns {missing}")
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and run outputs.

    Read from the session (``spark.checkpoint.dir``). A local session that
    names none gets a folder under its SQL warehouse; any other session must
    name one, because a machine-local folder is lost with its executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs inside the shared folder."""
    return f"{shared_dir(spark)}/ledgerspark-{name}-{uuid.uuid4().hex[:12]}"


def delete_at_exit(spark: SparkSession, path: str) -> str:
    """The path of a folder that this run makes; it goes when the session's JVM exits."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    return path


def materialise(df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """Write the frame once to the shared folder and scan it from there.

    Cuts the lineage like a checkpoint, but later reads prune columns, push
    filters and know the exact size. The folder goes when the session's JVM
    exits.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace a table in full with the frame's rows."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    replace_dataset(df.sparkSession, path, writer.parquet)


def replace_dataset(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace all that a path holds with what ``write`` puts into the folder it is given.

    The folder lies beside the current version. One rename then makes it the
    current one, so a write that stops early changes nothing. Versions that were
    replaced stay on disk, for readers that still use them.
    """
    version = uuid.uuid4().hex
    write(f"{path}/{VERSIONS}/{version}")
    new, fs = _open(spark, f"{path}/{CURRENT}-{version}")
    stream = fs.create(new)
    stream.writeBytes(f"{version}\n")
    stream.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    new = fs.makeQualified(new)
    files = hadoop.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(new, fs.makeQualified(hadoop.Path(f"{path}/{CURRENT}")), overwrite)
