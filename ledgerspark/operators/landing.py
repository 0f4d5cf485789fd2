"""Bronze operators: landing inventory, malformed rows, routing, drift, ledger.

All of them work on the rows produced by ``sources.archives.parse_landing``
(or on the ledger) with grouped aggregates; none collects records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.archives import (
    READ,
    feed_prefix,
    file_dataset,
    file_year,
    landing_path,
    member_target,
)
from ..sources.tables import materialise

SUCCESS = "SUCCESS"


def landing_files(landing: DataFrame) -> DataFrame:
    """Delivery records with their path, feed and reference year."""
    return landing.select(
        landing_path(landing).alias("arquivo_origem"),
        "file_name",
        file_dataset(F.col("file_name")).alias("dataset"),
        file_year(F.col("file_name")).alias("ano"),
        "archive_id",
        "published_at",
        "content",
    )


def successful_paths(ledger: DataFrame) -> DataFrame:
    """Distinct paths with a SUCCESS event in the ledger."""
    return ledger.filter(F.col("nivel_log") == SUCCESS).select("arquivo_origem").distinct()


def pending_archives(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per landing path: feed, year and whether it still needs loading."""
    paths = landing_files(landing).select("arquivo_origem", "dataset", F.col("ano").alias("ano_referencia")).distinct()
    done = successful_paths(ledger).withColumn("_done", F.lit(True))
    return paths.join(done, "arquivo_origem", "left").select(
        "arquivo_origem", "dataset", F.col("ano_referencia").cast("int"), F.col("_done").isNull().alias("pending")
    )


def pending_years(landing: DataFrame, ledger: DataFrame, first: int, last: int, feeds=("DFP", "FRE", "ITR")) -> DataFrame:
    """Expected yearly archives that no delivery has (``AUSENTE``) or no run has loaded (``PENDENTE``)."""
    years = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("ano_referencia")
    expected = landing.sparkSession.createDataFrame([(f,) for f in feeds], "dataset string").select("dataset", years)
    name = F.concat(F.lower("dataset"), F.lit("_cia_aberta_"), F.col("ano_referencia").cast("string"), F.lit(".zip"))
    files = landing.select(F.col("file_name").alias("arquivo"), landing_path(landing).alias("arquivo_origem"))
    done = successful_paths(ledger).withColumn("_done", F.lit(True))
    known = files.join(done, "arquivo_origem", "left").groupBy("arquivo").agg(F.bool_or(F.col("_done").isNotNull()).alias("_loaded"))
    return (
        expected.withColumn("arquivo", name)
        .join(known, "arquivo", "left")
        .filter(F.col("_loaded").isNull() | ~F.col("_loaded"))
        .select("dataset", "ano_referencia", "arquivo", F.when(F.col("_loaded").isNull(), "AUSENTE").otherwise("PENDENTE").alias("situacao"))
    )


def archive_inventory(parsed: DataFrame) -> DataFrame:
    """Per file: readable members with record counts, ignored members, bad files."""
    records = F.count_if(F.col("linha") >= 1)
    return parsed.groupBy("arquivo_origem", "membro", "status").agg(
        F.when(F.first("status") == READ, records).cast("bigint").alias("registros")
    ).select("arquivo_origem", "membro", "status", "registros")


def malformed_counts(parsed: DataFrame) -> DataFrame:
    """Per readable member: records kept, kept but padded, and rejected."""
    rec = F.col("linha") >= 1
    width, header = F.col("n_campos"), F.col("n_cabecalho")
    return (
        parsed.filter(F.col("status") == READ)
        .groupBy("arquivo_origem", "membro")
        .agg(
            F.count_if(rec & (width <= header)).cast("bigint").alias("linhas_boas"),
            F.count_if(rec & (width < header)).cast("bigint").alias("linhas_completadas"),
            F.count_if(rec & (width > header)).cast("bigint").alias("linhas_rejeitadas"),
        )
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records with more fields than their header, with path, member and line."""
    return parsed.filter((F.col("linha") >= 1) & (F.col("n_campos") > F.col("n_cabecalho"))).select(
        "arquivo_origem", "membro", "linha", F.array_join("campos", ";", "").alias("registro")
    )


REJECTED_TABLE = "rejected_records"


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per member and the rejected records; the files are unpacked once for both, and only rejected records are kept whole."""
    rejected = F.col("n_campos") > F.col("n_cabecalho")
    kept = parsed.withColumn("campos", F.when(rejected, F.col("campos")))
    kept = materialise(kept.drop("file_name"), "records")
    return malformed_counts(kept), rejected_records(kept)


def column_names(header: Column) -> Column:
    """A name for every header field: unnamed ones get their position, repeated ones (in any case) a number."""
    named = F.transform(header, lambda c, k: F.coalesce(c, F.concat(F.lit("coluna_"), (k + 1).cast("string"))))

    def distinct(c: Column, k: Column) -> Column:
        before = F.size(F.filter(F.slice(named, F.lit(1), k), lambda p: F.lower(p) == F.lower(c)))
        return F.when(before > 0, F.concat(c, F.lit("_"), (before + 1).cast("string"))).otherwise(c)

    return F.transform(named, distinct)


def member_headers(parsed: DataFrame) -> DataFrame:
    """Header row of every readable member with its target table and order key."""
    dataset = file_dataset(F.col("file_name"))
    year = file_year(F.col("file_name"))
    return parsed.filter((F.col("status") == READ) & (F.col("linha") == 0)).select(
        "arquivo_origem",
        "file_name",
        "membro",
        dataset.alias("dataset"),
        year.alias("ano"),
        member_target(F.col("membro"), year, feed_prefix(dataset)).alias("tabela_destino"),
        column_names(F.col("campos")).alias("cabecalho"),
    )


def route_members(parsed: DataFrame, filing_lines: DataFrame | None = None) -> DataFrame:
    """Target raw table of every distinct (CSV member, archive year)."""
    archived = (
        parsed.filter(F.col("membro").endswith(".csv") & F.lower(F.col("file_name")).endswith(".zip"))
        .filter(F.col("status") != "IGNORADO")
        .select(
            "membro",
            file_year(F.col("file_name")).alias("ano"),
            feed_prefix(file_dataset(F.col("file_name"))).alias("_prefix"),
        )
    )
    parts = [archived]
    if filing_lines is not None:
        parts.append(
            filing_lines.select(
                F.col("arquivo_membro").alias("membro"),
                file_year(F.col("metadata_arquivo_origem")).alias("ano"),
                feed_prefix(file_dataset(F.col("metadata_arquivo_origem"))).alias("_prefix"),
            )
        )
    members = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (
        members.distinct()
        .select("membro", F.col("ano").cast("int"), member_target(F.col("membro"), F.col("ano"), F.col("_prefix")).alias("tabela_destino"))
        .distinct()
    )


def schema_drift(headers: DataFrame, order=("ano", "arquivo_origem", "membro")) -> DataFrame:
    """Members whose header brings columns no earlier member of their target had.

    The first occurrence of every (target, column) is found with one grouped
    minimum over an order key, so no member's history is collected anywhere.
    The first member of a target never drifts; a missing column is not drift.
    """
    key = F.struct(*[F.col(c) for c in order])
    cols = headers.select(
        "arquivo_origem", "membro", "tabela_destino", key.alias("_k"),
        F.explode(F.array_distinct(F.transform("cabecalho", lambda c: F.lower(c)))).alias("_col"),
    ).filter(F.col("_col").isNotNull())
    first_col = cols.groupBy("tabela_destino", "_col").agg(F.min("_k").alias("_first_col"))
    first_member = headers.groupBy("tabela_destino").agg(F.min(key).alias("_first_member"))
    new = (
        cols.join(first_col, ["tabela_destino", "_col"])
        .join(first_member, "tabela_destino")
        .filter((F.col("_k") == F.col("_first_col")) & (F.col("_k") != F.col("_first_member")))
    )
    return new.groupBy("arquivo_origem", "membro", "tabela_destino").agg(
        F.sort_array(F.collect_set("_col")).alias("colunas_novas")
    )


def ledger_file_status(ledger: DataFrame) -> DataFrame:
    """Per file: events, latest level and time, success, drift and loaded rows."""
    latest = F.max_by(F.struct("nivel_log", "data_execucao"), F.struct("data_execucao", "log_id"))
    loaded = F.regexp_extract(F.col("mensagem"), r"^Carregadas ([0-9]+) linhas em ", 1)
    return ledger.groupBy("arquivo_origem").agg(
        F.count(F.lit(1)).alias("eventos"),
        latest.alias("_last"),
        F.bool_or(F.col("nivel_log") == SUCCESS).alias("concluido"),
        F.bool_or(F.coalesce(F.col("schema_drift_detectado"), F.lit(False))).alias("drift"),
        F.coalesce(F.sum(F.when(loaded != "", loaded.cast("bigint"))), F.lit(0)).cast("bigint").alias("linhas"),
    ).select(
        "arquivo_origem",
        F.col("eventos").cast("bigint"),
        F.col("_last.nivel_log").alias("ultimo_nivel"),
        F.col("_last.data_execucao").cast("timestamp_ntz").alias("ultima_execucao"),
        "concluido",
        "drift",
        "linhas",
    )
