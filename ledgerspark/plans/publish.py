"""Publish the approved curated tables by year, with a manifest to check a copy against."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, replace_dataset, table_location

MANIFEST = "manifest"
#: Names the folder of each part; the files keep all columns of the table.
YEAR = "ano"


def _manifest(tables: dict[str, DataFrame], approved: set[str]) -> DataFrame:
    parts = [
        df.groupBy("DT_REFER_ANO")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_distinct("CNPJ_CIA").alias("empresas"),
            F.sum("VL_CONTA_TRATADO").cast("decimal(38,10)").alias("soma_valores"),
        )
        .select(F.lit(name).alias("tabela"), "*", F.lit(name in approved).alias("publicado"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], approvals: DataFrame, path: str, counted: dict[str, DataFrame] | None = None) -> DataFrame:
    """Replace the published dataset at ``path``; return its manifest.

    Approved tables get one part per year. The others stay in the manifest, but
    none of their rows are published. Tables and manifest become visible
    together, so a publication that stops early changes nothing. ``approvals``
    has one row per table. ``counted`` are the same rows in fewer columns, if the
    manifest can read those with less work.
    """
    approved = {row["tabela"] for row in approvals.where("aprovado").select("tabela").collect()}

    def write(folder: str) -> None:
        for name in sorted(approved & tables.keys()):
            by_year = tables[name].withColumn(YEAR, F.col("DT_REFER_ANO")).hint("rebalance", F.col(YEAR))
            by_year.write.partitionBy(YEAR).parquet(f"{folder}/{name}")
        _manifest(counted or tables, approved).write.parquet(f"{folder}/{MANIFEST}")

    replace_dataset(spark, path, write)
    return read_published(spark, path, MANIFEST)


def read_published(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The manifest or a table of the dataset that is published at ``path`` now."""
    df = read_table(spark, f"{table_location(spark, path)}/{table}", table)
    return df.drop(YEAR)
