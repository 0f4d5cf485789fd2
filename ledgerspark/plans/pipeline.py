"""The whole curation run: eligible companies, consolidation, three statements.

Each step reads what the previous step wrote, fails naming any missing
input, and replaces its own table in full, so a second run gives the same
tables.  Writing the consolidated table once means the three statement
steps scan Parquet instead of recomputing the version pick and leaf flags.

A consolidated or curated line depends on no line of another company or
reference date.  When lines of some filings are added, those filings alone are
worked out again; the tables' other rows are copied as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..operators.universe import company_dimension, select_eligible
from ..schemas import RAW_STATEMENT_COLUMNS
from ..sources.tables import materialise, read_table, replace_table, table_exists
from ..specs import PAIR_KEY, STATEMENTS
from .consolidate import WRITE_KEY, consolidate_statements, current_company_lines, write_order
from .curate import curate_statement
from .ingest import IngestLayout, ingest_feed


PAIRS = list(PAIR_KEY)


@dataclass(frozen=True)
class LayerLayout:
    """Folder of the curated layer's tables."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def select_companies_step(spark: SparkSession, registry_path: str, layout: LayerLayout) -> str:
    registry = read_table(spark, registry_path, "company_registry", ["CNPJ_CIA", "SIT", "TP_MERC", "SIT_EMISSOR"])
    replace_table(select_eligible(registry), layout.path(presets.ELIGIBLE_TABLE))
    return presets.ELIGIBLE_TABLE


def _replace_filings(spark: SparkSession, rows: DataFrame, path: str, filings: DataFrame | None, partition_by=()) -> None:
    """Replace a table with the rows or, if ``filings`` are given, with the rows and its own ones of all other filings."""
    if filings is not None:
        rows = read_table(spark, path).join(filings, PAIRS, "left_anti").unionByName(rows)
        if partition_by:
            rows = rows.sortWithinPartitions(*WRITE_KEY)
    replace_table(rows, path, partition_by=partition_by)


def _of(lines: DataFrame, filings: DataFrame | None) -> DataFrame:
    return lines if filings is None else lines.join(filings, PAIRS, "left_semi")


def consolidate_step(
    spark: SparkSession, lines_path: str, layout: LayerLayout, landed: DataFrame | None = None, filings: DataFrame | None = None
) -> str:
    companies = read_table(spark, layout.path(presets.ELIGIBLE_TABLE), presets.ELIGIBLE_TABLE, ["CNPJ_CIA"])
    lines = read_table(spark, lines_path, "filing_lines", ["CNPJ_CIA", "DT_REFER", "VERSAO", "CD_CONTA", "arquivo_membro"])
    if landed is not None:
        lines = lines.unionByName(landed, allowMissingColumns=True)
    lines = materialise(_of(current_company_lines(lines, companies), filings), "current-lines")
    consolidated = write_order(consolidate_statements(lines, companies))
    _replace_filings(spark, consolidated, layout.path(presets.CONSOLIDATED_TABLE), filings, ("_origem_tabela",))
    return presets.CONSOLIDATED_TABLE


def curate_step(spark: SparkSession, spec, layout: LayerLayout, filings: DataFrame | None = None) -> str:
    consolidated = read_table(spark, layout.path(presets.CONSOLIDATED_TABLE), presets.CONSOLIDATED_TABLE)
    companies = read_table(spark, layout.path(presets.ELIGIBLE_TABLE), presets.ELIGIBLE_TABLE, ["CNPJ_CIA"])
    curated = curate_statement(_of(consolidated, filings), company_dimension(companies), spec)
    _replace_filings(spark, curated, layout.path(spec.table), filings)
    return spec.table


def run_curation(
    spark: SparkSession,
    lines_path: str,
    registry_path: str,
    layout: LayerLayout,
    landed: DataFrame | None = None,
    filings: DataFrame | None = None,
) -> DataFrame:
    """Run the five steps in order; return rows per written table.

    ``landed`` are further statement lines beside those at ``lines_path``. With
    ``filings`` (company and reference date), the tables are there already and
    the lines of no other filing have changed since, nor has the registry.

    Any step failure raises, which stops the run and reports it as failed.
    """
    written = [select_companies_step(spark, registry_path, layout), consolidate_step(spark, lines_path, layout, landed, filings)]
    for spec in STATEMENTS:
        written.append(curate_step(spark, spec, layout, filings))
    counts = [(t, read_table(spark, layout.path(t), t).count()) for t in written]
    return spark.createDataFrame(counts, "tabela string, linhas bigint")


def landed_statement_lines(spark: SparkSession, landing: IngestLayout) -> DataFrame | None:
    """The lines of the seven consolidated raw tables that a landing area has, if any."""
    lines = None
    for table in presets.STATEMENT_TABLES:
        if table_exists(spark, landing.raw(table)):
            raw = spark.read.option("mergeSchema", True).parquet(landing.raw(table))
            known = {c.lower(): c for c in raw.columns}
            own = raw.select(*[F.col(known[c.lower()]).cast("string").alias(c) for c in RAW_STATEMENT_COLUMNS if c.lower() in known])
            own = own.withColumn("_origem_tabela", F.lit(table))
            lines = own if lines is None else lines.unionByName(own, allowMissingColumns=True)
    return lines


def _filings(lines: DataFrame) -> DataFrame:
    return lines.select(*PAIRS).distinct()


def refresh_curated(
    spark: SparkSession,
    archives: DataFrame,
    prior_ledger: DataFrame,
    lines_path: str,
    registry_path: str,
    landing: IngestLayout,
    layout: LayerLayout,
) -> DataFrame:
    """Land pending annual archives and curate again; rows per table before and after.

    A repeated run lands nothing again, as the landing area keeps its ledger,
    and gives the same tables. The second curation works out only the filings that
    the landing area has lines of, or had before, as a landed file may replace an earlier one.
    """
    earlier = landed_statement_lines(spark, landing)
    before = run_curation(spark, lines_path, registry_path, layout, earlier).withColumnRenamed("linhas", "linhas_antes")
    touched = [materialise(_filings(earlier), "filings")] if earlier is not None else []
    ingest_feed(spark, archives, prior_ledger, "DFP", landing)
    landed = landed_statement_lines(spark, landing)
    if landed is not None:
        touched.append(_filings(landed))
    if touched:
        filings = materialise(reduce(DataFrame.union, touched).distinct(), "filings")
        after = run_curation(spark, lines_path, registry_path, layout, landed, filings)
    else:
        after = run_curation(spark, lines_path, registry_path, layout)
    return before.join(after.withColumnRenamed("linhas", "linhas_depois"), "tabela")
