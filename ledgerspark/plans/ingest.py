"""Land pending feed files into raw text tables, with lineage, drift and a ledger.

One batch job per feed:

1. landing files of the feed, minus paths the ledgers record as SUCCESS;
   of pending archives with the same name and bytes only the earliest loads;
2. the files are unpacked on the executors once and the parsed rows are
   written to a staging table (lineage cut, nothing re-parsed), which goes
   when the session ends;
3. each target raw table gets the good records (short ones padded), with load
   time and origin path, written with dynamic partition overwrite on the
   origin path -- a re-run or a retry after a crash replaces that archive's
   rows instead of duplicating them;
4. rejected records go to their own table, with path, member and line;
5. ledger events are appended last, so SUCCESS is only recorded for files
   whose rows are all committed.

The drift baseline is the union of headers of every earlier file of the
feed, loaded or not, in (year, path) order.  Headers are kept in a table of
their own, so a run opens only files whose headers it does not know yet.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import presets
from ..operators import landing as L
from ..operators.numbering import number_rows
from ..sources import archives
from ..sources.tables import materialise, table_exists

SUMMARY_SCHEMA = (
    "arquivo_origem string, tabela_destino string, linhas_carregadas bigint, linhas_rejeitadas bigint, "
    "colunas_novas array<string>"
)
HEADER_SCHEMA = (
    "arquivo_origem string, file_name string, membro string, dataset string, ano int, tabela_destino string, "
    "cabecalho array<string>"
)
LEDGER_SCHEMA = (
    "log_id bigint, data_execucao timestamp, nivel_log string, ano_referencia int, arquivo_origem string, "
    "tabela_destino string, mensagem string, schema_drift_detectado boolean"
)


@dataclass(frozen=True)
class IngestLayout:
    """Where one landing area's raw tables, rejects, ledger and known headers live."""

    root: str

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"

    @property
    def headers(self) -> str:
        return f"{self.root}/headers"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def read_ledger(spark: SparkSession, layout: IngestLayout) -> DataFrame | None:
    """The ledger this layout has written so far, if any."""
    if table_exists(spark, layout.ledger):
        return spark.read.parquet(layout.ledger)
    return None


def _without_loaded(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    return files if ledger is None else files.join(L.successful_paths(ledger), "arquivo_origem", "left_anti")


def _pending(files: DataFrame, prior: DataFrame | None, own: DataFrame | None, dedupe_bytes: bool) -> DataFrame:
    files = _without_loaded(files, prior)
    pending = _without_loaded(files, own)
    if not dedupe_bytes:
        return pending
    # Of files the prior ledger leaves pending, only the earliest with the same
    # name and bytes loads. Those this layout has loaded since still take part
    # in the ranking, so a re-run adds nothing. It runs on metadata only.
    keys = files.select("archive_id", "file_name", "published_at", F.sha2("content", 256).alias("_h"))
    first = F.row_number().over(Window.partitionBy("file_name", "_h").orderBy("published_at", "archive_id"))
    winners = keys.withColumn("_r", first).filter("_r = 1").select("archive_id")
    return pending.join(winners, "archive_id", "left_semi")


def _known_headers(spark: SparkSession, files: DataFrame, layout: IngestLayout) -> DataFrame:
    """Member headers of the files; those of files not seen before are read and added to the layout's table."""
    unseen = files
    if table_exists(spark, layout.headers):
        seen = spark.read.schema(HEADER_SCHEMA).parquet(layout.headers).select("arquivo_origem").distinct()
        unseen = files.join(seen, "arquivo_origem", "left_anti")
    L.member_headers(archives.parse_landing(unseen, headers_only=True)).write.mode("append").parquet(layout.headers)
    known = spark.read.schema(HEADER_SCHEMA).parquet(layout.headers)
    return known.join(files.select("arquivo_origem"), "arquivo_origem", "left_semi")


def _drift(spark: SparkSession, files: DataFrame, order: str, layout: IngestLayout) -> DataFrame:
    headers = _known_headers(spark, files, layout)
    if order == "published":
        headers = headers.join(files.select("arquivo_origem", "published_at"), "arquivo_origem")
        return L.schema_drift(headers, order=("published_at", "arquivo_origem", "membro"))
    return L.schema_drift(headers)


def _target() -> Column:
    """The raw table of a parsed record."""
    year, dataset = archives.file_year(F.col("file_name")), archives.file_dataset(F.col("file_name"))
    return archives.member_target(F.col("membro"), year, archives.feed_prefix(dataset))


def landed_lines(spark: SparkSession, files: DataFrame, tables: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Good records of all readable files that belong in the given raw tables, loaded or not.

    Columns are found by name in any case, and NULL where a member lacks them;
    ``_origem_tabela`` holds the table, ``arquivo_origem`` the file.
    """
    parsed = materialise(archives.parse_landing(files).filter((F.col("status") == archives.READ) & _target().isin(*tables)), "landed-lines")
    headers = L.member_headers(parsed).select("arquivo_origem", "membro", "tabela_destino", "cabecalho")
    good = parsed.filter((F.col("linha") >= 1) & (F.col("n_campos") <= F.col("n_cabecalho")))
    values = [_field(c).alias(c) for c in columns]
    return good.join(headers, ["arquivo_origem", "membro"]).select(*values, "arquivo_origem", F.col("tabela_destino").alias("_origem_tabela"))


def _field(column: str) -> Column:
    """A record's field by its position in the member's own header; NULL where either lacks it."""
    pos = F.array_position(F.transform("cabecalho", F.lower), F.lit(column.lower())).cast("int")
    return F.when((pos > 0) & (pos <= F.size("campos")), F.try_element_at(F.col("campos"), pos))


def table_columns(headers: DataFrame) -> DataFrame:
    """The columns of every raw table, each in one spelling (``c``).

    A plain explode would also filter by its list, and so name the columns of
    every record from which the headers are picked, not of headers alone.
    """
    columns = headers.select("tabela_destino", F.explode_outer("cabecalho").alias("c")).filter(F.col("c").isNotNull())
    return columns.groupBy("tabela_destino", F.lower("c").alias("k")).agg(F.min("c").alias("c"))


def _raw_rows(records: DataFrame, header: DataFrame, columns: list[str], loaded_at: str) -> DataFrame:
    joined = records.join(header, ["arquivo_origem", "membro"])
    values = [_field(c).alias(c) for c in columns]
    return joined.select(
        *values,
        F.lit(loaded_at).alias("metadata_data_carga"),
        F.col("arquivo_origem").alias("metadata_arquivo_origem"),
        F.col("membro").alias("arquivo_membro"),
    )


def ingest_feed(
    spark: SparkSession,
    landing: DataFrame,
    prior_ledger: DataFrame | None,
    feed: str,
    layout: IngestLayout,
    run_id: str | None = None,
) -> DataFrame:
    """Load every pending file of one feed; return rows loaded per (path, target).

    Result columns: ``arquivo_origem, tabela_destino, linhas_carregadas,
    linhas_rejeitadas, colunas_novas`` (sorted, empty when none).
    """
    feed = feed.upper()
    if feed not in presets.FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(presets.FEEDS)}")
    _, archived = presets.FEEDS[feed]
    files = L.landing_files(landing).filter(F.col("dataset") == feed)
    pending = _pending(files, prior_ledger, read_ledger(spark, layout), dedupe_bytes=archived)
    drift = _drift(spark, files, "year" if archived else "published", layout)
    return ingest_files(spark, pending, layout, drift, run_id)


def ingest_files(
    spark: SparkSession,
    pending: DataFrame,
    layout: IngestLayout,
    drift: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the given landing files (any feed) into raw tables; return the summary.

    ``pending`` has the columns of ``landing_files``.  ``drift`` lists new
    columns per (path, member, target); without it no drift is reported.
    """
    run_id = run_id or new_run_id()
    loaded_at = dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")

    parsed = materialise(archives.parse_landing(pending).withColumn("_target", _target()), "staging", ["_target"])
    if parsed.isEmpty():
        return spark.createDataFrame([], SUMMARY_SCHEMA)

    headers = L.member_headers(parsed)
    counts = L.malformed_counts(parsed)
    per_target = (
        headers.join(counts, ["arquivo_origem", "membro"])
        .groupBy("arquivo_origem", "tabela_destino")
        .agg(F.sum("linhas_boas").alias("linhas_carregadas"), F.sum("linhas_rejeitadas").alias("linhas_rejeitadas"))
    )
    if drift is None:
        drift = spark.createDataFrame([], "arquivo_origem string, membro string, tabela_destino string, colunas_novas array<string>")
    drift_by_target = drift.groupBy("arquivo_origem", "tabela_destino").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("colunas_novas")))).alias("colunas_novas")
    )
    summary = per_target.join(drift_by_target, ["arquivo_origem", "tabela_destino"], "left").select(
        "arquivo_origem",
        "tabela_destino",
        F.col("linhas_carregadas").cast("bigint"),
        F.col("linhas_rejeitadas").cast("bigint"),
        F.coalesce("colunas_novas", F.array().cast("array<string>")).alias("colunas_novas"),
    )

    # Raw tables: one write per target, which reads only that target's staged
    # records and replaces only the partitions of the archives loaded now.
    good = parsed.filter((F.col("linha") >= 1) & (F.col("n_campos") <= F.col("n_cabecalho")))
    header_cols = headers.select("arquivo_origem", "membro", "tabela_destino", "cabecalho")
    for row in table_columns(header_cols).groupBy("tabela_destino").agg(F.collect_set("c").alias("cols")).collect():
        table = row["tabela_destino"]
        member_header = header_cols.filter(F.col("tabela_destino") == table).drop("tabela_destino")
        raw = _raw_rows(good.filter(F.col("_target") == table), member_header, sorted(row["cols"]), loaded_at)
        (
            raw.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("metadata_arquivo_origem")
            .parquet(layout.raw(table))
        )

    L.rejected_records(parsed).withColumn("run_id", F.lit(run_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("arquivo_origem").parquet(layout.rejected)
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arquivo_origem").parquet(
        layout.loads
    )

    events = ledger_events(pending, parsed, summary, loaded_at)
    existing = read_ledger(spark, layout)
    start = (existing.agg(F.max("log_id")).first()[0] or 0) if existing is not None else 0
    order = [F.col("_file_order"), F.col("_seq"), F.col("tabela_destino")]
    numbered = number_rows(events, order, "log_id").withColumn("log_id", F.col("log_id") + F.lit(start))
    numbered.select(*[c.split()[0] for c in LEDGER_SCHEMA.split(", ")]).write.mode("append").parquet(layout.ledger)
    # Read the committed summary back for the paths of this run only; the
    # staged rows, unlike the pending list, no longer depend on the ledger.
    run_paths = parsed.select("arquivo_origem").distinct()
    return (
        spark.read.schema(SUMMARY_SCHEMA).parquet(layout.loads)
        .join(run_paths, "arquivo_origem", "left_semi")
        .select("arquivo_origem", "tabela_destino", "linhas_carregadas", "linhas_rejeitadas", "colunas_novas")
    )


def ledger_events(pending: DataFrame, parsed: DataFrame, summary: DataFrame, loaded_at: str) -> DataFrame:
    """Ledger rows of one run: start, per-table loads, drift, warnings, errors, success.

    One row per file or per (file, target).
    """
    ts = F.to_timestamp(F.lit(loaded_at))
    files = pending.select(
        "arquivo_origem", "file_name", F.col("ano").alias("ano_referencia"),
        F.struct("published_at", "arquivo_origem").alias("_file_order"),
    )
    status = parsed.filter(F.col("linha").isNull() & (F.col("status").isin(archives.CORRUPT, archives.NO_CSV, archives.FAILED))).select(
        "arquivo_origem", "status"
    ).distinct()

    def event(df, level, message, table=None, drift=False, seq=0):
        return df.select(
            ts.alias("data_execucao"),
            F.lit(level).alias("nivel_log"),
            F.col("ano_referencia").cast("int"),
            "arquivo_origem",
            (table if table is not None else F.lit(None).cast("string")).alias("tabela_destino"),
            message.alias("mensagem"),
            (drift if isinstance(drift, Column) else F.lit(drift)).alias("schema_drift_detectado"),
            "_file_order",
            F.lit(seq).alias("_seq"),
        )

    start = event(files, "INFO", F.concat(F.lit("Iniciando processamento de "), F.col("file_name")))
    loads = summary.join(files, "arquivo_origem")
    has_drift = F.size("colunas_novas") > 0
    loaded = event(
        loads, "INFO",
        F.concat(F.lit("Carregadas "), F.col("linhas_carregadas").cast("string"), F.lit(" linhas em "), F.col("tabela_destino")),
        F.col("tabela_destino"), has_drift, 2,
    )
    drifted = event(
        loads.filter(has_drift), "WARNING",
        F.concat(F.lit("Schema drift detectado: novas colunas "), F.array_join("colunas_novas", ", ")),
        F.col("tabela_destino"), True, 1,
    )
    bad = files.join(status, "arquivo_origem")
    no_csv = event(bad.filter(F.col("status") == archives.NO_CSV), "WARNING", F.lit("Nenhum CSV encontrado no arquivo"), seq=3)
    corrupt = event(
        bad.filter(F.col("status") == archives.CORRUPT), "ERROR", F.lit("Arquivo corrompido: não é um ZIP válido"), seq=3
    )
    failed = event(bad.filter(F.col("status") == archives.FAILED), "FATAL", F.lit("Erro inesperado no processamento"), seq=3)
    done = event(files.join(status, "arquivo_origem", "left_anti"), "SUCCESS", F.lit("Processamento concluído"), seq=4)
    return start.unionByName(loaded).unionByName(drifted).unionByName(no_csv).unionByName(corrupt).unionByName(failed).unionByName(done)
