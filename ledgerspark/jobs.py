"""Named jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder holding the landed Parquet
tables (``filing_lines``, ``company_registry``, ``landing_archives``,
``load_log``) and returns a DataFrame; nothing is collected.  Queries are lazy
plans from the landed tables, but those that use the same lines several times
write these once.  Jobs that build a layer table, land files or
consume a stream write when they are called and return what they wrote.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import presets
from .operators import audit, hierarchy, history, identities, indicators, landing, normalize, revisions, universe
from .plans import consolidate, curate, ingest, publish, scorecard
from .sources import archives
from .sources.tables import materialise, read_table, replace_table, run_folder
from .specs import (
    BALANCE_SHEET,
    CASH_FLOW,
    CASH_FLOW_IDENTITY_WITHOUT_FX,
    FILING_KEY,
    FIVE_RULES,
    INCOME_STATEMENT,
    SIX_RULES,
)

FILING_LINES = "filing_lines"
REGISTRY = "company_registry"
LANDING = "landing_archives"
LEDGER = "load_log"
ANNUAL = "annual_archives"
ANNUAL_LEDGER = "annual_load_log"
EXTRA = "extra_archives"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one landed table of the folder, failing with its name if absent."""
    return read_table(spark, f"{base.rstrip('/')}/{name}.parquet", name)


def _replaced(spark: SparkSession, df: DataFrame, table: str, partition_by=()) -> DataFrame:
    """The frame's rows, read back from the layer table that they replace."""
    path = f"{run_folder(spark, 'layer')}/{table}"
    replace_table(df, path, partition_by)
    return read_table(spark, path, table).select(df.columns)


class Silver:
    """The curation plans over one folder, built lazily and shared by the jobs.

    Each curated statement is a lazy plan
    from the raw lines, so its reader's filters and columns reach the scans.
    Readers of several statements that need few columns take ``lines_with``,
    which works all of them out together, or ``written_lines`` to use them more than once.
    """

    def __init__(self, spark: SparkSession, base: str, loaded_before: str | None = None):
        self.spark = spark
        self.base = base
        self.loaded_before = loaded_before

    @cached_property
    def filing_lines(self) -> DataFrame:
        lines = load(self.spark, self.base, FILING_LINES)
        return lines.filter(F.col("metadata_data_carga") < self.loaded_before) if self.loaded_before else lines

    @cached_property
    def registry(self) -> DataFrame:
        return load(self.spark, self.base, REGISTRY)

    @cached_property
    def consolidated(self) -> DataFrame:
        return consolidate.consolidate_statements(self.filing_lines, self.registry)

    @cached_property
    def latest_lines(self) -> DataFrame:
        """The consolidated lines before the account tree is known, with their statement type."""
        return normalize.classify_statement(consolidate.latest_scaled_lines(self.filing_lines, self.registry))

    @cached_property
    def dimension(self) -> DataFrame:
        return universe.company_dimension(self.registry)

    @cached_property
    def statement_lines(self) -> DataFrame:
        """Balance-sheet, income and cash-flow lines with canonical labels."""
        lines = self.latest_lines.filter(F.col("GRUPO_DFP_TRATADO").isin("BP", "DRE", "DFC"))
        return hierarchy.canonicalize_labels(lines)

    @cached_property
    def balance_lines(self) -> DataFrame:
        """Keys, amounts and leaf flags of the consolidated balance-sheet lines, written once."""
        lines = curate.lines_with_leaves(self.filing_lines, self.registry)
        return materialise(lines.filter(F.col("GRUPO_DFP_TRATADO") == "BP"), "balance-lines")

    def lines_of(self, code: str) -> DataFrame:
        return self.latest_lines.filter(F.col("GRUPO_DFP_TRATADO") == code)

    def curated(self, spec) -> DataFrame:
        return curate.curate_filings(self.filing_lines, self.registry, self.dimension, spec)

    @cached_property
    def bp(self) -> DataFrame:
        return self.curated(BALANCE_SHEET)

    @cached_property
    def dre(self) -> DataFrame:
        return self.curated(INCOME_STATEMENT)

    @cached_property
    def dfc(self) -> DataFrame:
        return self.curated(CASH_FLOW)

    def lines_with(self, *columns: str) -> DataFrame:
        """The lines of all curated tables, worked out together, with few columns and those named here."""
        return curate.curated_lines(self.filing_lines, self.registry, self.dimension, columns)

    def written_lines(self, *columns: str, codes: tuple[str, ...] = ()) -> DataFrame:
        """The lines of all curated tables, or those of some accounts, written once."""
        lines = self.lines_with(*columns)
        return materialise(lines.filter(F.col("CD_CONTA").isin(*codes)) if codes else lines, "curated")

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {"n1_bp": self.bp, "n1_dre": self.dre, "n1_dfc": self.dfc}


def _by_table(lines: DataFrame) -> dict[str, DataFrame]:
    return {name: lines.filter(F.col("tabela") == name) for name in presets.CURATED_TABLES.values()}


# --- company universe -------------------------------------------------------


def _eligible(spark: SparkSession, base: str) -> DataFrame:
    return universe.select_eligible(load(spark, base, REGISTRY), SIX_RULES)


def select_eligible_companies(spark: SparkSession, base: str) -> DataFrame:
    """Comparable companies: active, listed, operating, outside finance (six rules)."""
    return _replaced(spark, _eligible(spark, base), presets.ELIGIBLE_TABLE)


def select_eligible_companies_five_rules(spark: SparkSession, base: str) -> DataFrame:
    """Eligible companies under the analysis's five sector exclusions."""
    return universe.select_eligible(load(spark, base, REGISTRY), FIVE_RULES)


def company_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per eligible company with a single sector."""
    return universe.company_dimension(load(spark, base, REGISTRY))


def eligibility_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Registry rows left after each cumulative eligibility rule."""
    return universe.eligibility_funnel(load(spark, base, REGISTRY), FIVE_RULES)


def excluded_sectors(spark: SparkSession, base: str) -> DataFrame:
    """Rows per financial sector removed from otherwise eligible companies."""
    return universe.excluded_sectors(load(spark, base, REGISTRY), FIVE_RULES)


def universe_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size of the eligible universe and its distinct categories."""
    return universe.universe_summary(_eligible(spark, base))


def category_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Eligible companies per sector, state, control type and category."""
    return universe.category_distribution(_eligible(spark, base))


def top_category(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent sector, state and control type among eligible companies."""
    return universe.top_category(_eligible(spark, base))


# --- consolidation steps ----------------------------------------------------


def current_period_lines(spark: SparkSession, base: str) -> DataFrame:
    """Current-period lines of the seven consolidated statement tables."""
    return normalize.current_period_lines(load(spark, base, FILING_LINES))


def latest_version(spark: SparkSession, base: str) -> DataFrame:
    """Current lines of the numerically highest version per table, company and date."""
    return normalize.latest_version(current_period_lines(spark, base), numeric=True)


def latest_version_text_order(spark: SparkSession, base: str) -> DataFrame:
    """Latest version when versions compare as text ('9' beats '10')."""
    return normalize.latest_version(current_period_lines(spark, base), numeric=False)


def normalize_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Scaled decimal amounts of the latest current lines, zeros dropped."""
    return normalize.normalize_amounts(latest_version(spark, base))


def classify_statement(spark: SparkSession, base: str) -> DataFrame:
    """Statement type of every distinct statement title."""
    titles = load(spark, base, FILING_LINES).select("GRUPO_DFP").distinct()
    return normalize.classify_statement(titles)


def derive_periods(spark: SparkSession, base: str) -> DataFrame:
    """Dates, years and code digits of every distinct (date, period end, code)."""
    keys = load(spark, base, FILING_LINES).select("DT_REFER", "DT_FIM_EXERC", "CD_CONTA").distinct()
    return normalize.derive_periods(keys)


def restrict_to_companies(spark: SparkSession, base: str) -> DataFrame:
    """Statement lines of eligible companies, never multiplied by registry repeats."""
    lines = normalize.tag_source_table(load(spark, base, FILING_LINES))
    return normalize.restrict_to_companies(lines, universe.select_eligible(load(spark, base, REGISTRY)))


def account_ancestors(spark: SparkSession, base: str) -> DataFrame:
    """Every proper ancestor of each distinct account code."""
    return hierarchy.account_ancestors(load(spark, base, FILING_LINES))


def flag_leaves(spark: SparkSession, base: str) -> DataFrame:
    """Leaf flag per distinct (filing, code) of the consolidated lines."""
    lines = consolidate.latest_scaled_lines(load(spark, base, FILING_LINES), load(spark, base, REGISTRY))
    return hierarchy.leaf_flags(lines, FILING_KEY)


def consolidate_statements(spark: SparkSession, base: str) -> DataFrame:
    """The consolidated statement table (23 columns), written in the order of source table, company, date and code."""
    lines = consolidate.write_order(Silver(spark, base).consolidated)
    return _replaced(spark, lines, presets.CONSOLIDATED_TABLE, ("_origem_tabela",))


def order_statement(spark: SparkSession, base: str) -> DataFrame:
    """Consolidated rows ordered by table, company, date and code."""
    return consolidate.order_statement(Silver(spark, base).consolidated)


def statement_with_sector(spark: SparkSession, base: str) -> DataFrame:
    """Balance-sheet, income and cash-flow lines with their company's sector."""
    s = Silver(spark, base)
    return curate.statement_with_sector(s.consolidated, s.dimension).select(
        "CNPJ_CIA", "DT_REFER", "VERSAO", "GRUPO_DFP_TRATADO", "CD_CONTA", "DS_CONTA", "VL_CONTA_TRATADO", "SETOR_ATIV"
    )


def canonicalize_labels(spark: SparkSession, base: str) -> DataFrame:
    """Canonical label and change flag per distinct (statement, reported label)."""
    return (
        Silver(spark, base)
        .statement_lines.select("GRUPO_DFP_TRATADO", "DS_CONTA_REPORTADA", "DS_CONTA", "FLAG_NORMALIZACAO")
        .distinct()
    )


def level_labels(spark: SparkSession, base: str) -> DataFrame:
    """Hierarchy level labels per (statement, filing, code) from the filing's labels."""
    return hierarchy.level_labels(Silver(spark, base).statement_lines, FILING_KEY).select(
        "GRUPO_DFP_TRATADO", *FILING_KEY, "CD_CONTA", *[f"DS_NIVEL_{i}" for i in range(1, 6)]
    )


def level_labels_global(spark: SparkSession, base: str) -> DataFrame:
    """Hierarchy level labels per (statement, code) from one statement-wide lookup."""
    return hierarchy.level_labels_global(Silver(spark, base).statement_lines)


REBUILD_COLUMNS = ["CNPJ_CIA", "DT_REFER", "VERSAO", "CD_CONTA", "IS_LEAF", "VL_CONTA_TRATADO", "FLAG_RECONSTRUCAO"]


def rebuild_parents(spark: SparkSession, base: str) -> DataFrame:
    """Balance-sheet parents rebuilt from their leaf descendants, per filing."""
    return hierarchy.rebuild_parents(Silver(spark, base).balance_lines, FILING_KEY).select(*REBUILD_COLUMNS)


def rebuild_parents_compat(spark: SparkSession, base: str) -> DataFrame:
    """Balance-sheet parents under the literal direct-children, every-filing rule."""
    lines = Silver(spark, base).balance_lines
    return hierarchy.rebuild_parents(lines, FILING_KEY, mode="compat").select(*REBUILD_COLUMNS)


def balance_status(spark: SparkSession, base: str) -> DataFrame:
    """Assets vs liabilities and equity per balance-sheet filing, after rebuild."""
    rebuilt = hierarchy.rebuild_parents(Silver(spark, base).balance_lines, FILING_KEY)
    return identities.identity_status(rebuilt, BALANCE_SHEET.identity)


def _lines_of(spark, base, code):
    return Silver(spark, base).lines_of(code)


def income_status(spark: SparkSession, base: str) -> DataFrame:
    """Revenue plus cost vs gross profit per income-statement filing."""
    return identities.identity_status(_lines_of(spark, base, "DRE"), INCOME_STATEMENT.identity)


def cashflow_status(spark: SparkSession, base: str) -> DataFrame:
    """Flows plus exchange effect vs change in cash per cash-flow filing."""
    return identities.identity_status(_lines_of(spark, base, "DFC"), CASH_FLOW.identity)


def cashflow_status_compat(spark: SparkSession, base: str) -> DataFrame:
    """Cash-flow check without the exchange-rate term, as first stored."""
    return identities.identity_status(_lines_of(spark, base, "DFC"), CASH_FLOW_IDENTITY_WITHOUT_FX)


def validation_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of testable filings passing their identity, per statement."""
    s = Silver(spark, base)
    return identities.validation_rate(
        {
            "BP": identities.identity_status(hierarchy.rebuild_parents(s.balance_lines, FILING_KEY), BALANCE_SHEET.identity),
            "DRE": identities.identity_status(s.lines_of("DRE"), INCOME_STATEMENT.identity),
            "DFC": identities.identity_status(s.lines_of("DFC"), CASH_FLOW.identity),
        }
    )


def curate_balance_sheet(spark: SparkSession, base: str) -> DataFrame:
    """The curated balance sheet (29 columns)."""
    return _replaced(spark, Silver(spark, base).bp, presets.CURATED_TABLES["BP"])


def curate_income_statement(spark: SparkSession, base: str) -> DataFrame:
    """The curated income statement (29 columns)."""
    return _replaced(spark, Silver(spark, base).dre, presets.CURATED_TABLES["DRE"])


def curate_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    """The curated cash-flow statement (29 columns)."""
    return _replaced(spark, Silver(spark, base).dfc, presets.CURATED_TABLES["DFC"])


# --- audits -------------------------------------------------------------------


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct keys, date range and NULL amounts per curated table."""
    return audit.table_profile(Silver(spark, base).lines_with(), presets.CURATED_TABLES.values())


def root_balance_audit(spark: SparkSession, base: str) -> DataFrame:
    """Root assets vs root liabilities and equity per company, name and date."""
    return audit.root_balance_audit(Silver(spark, base).bp)


def parent_child_audit(spark: SparkSession, base: str) -> DataFrame:
    """Income-statement parents vs the sum of their direct children."""
    return audit.parent_child_audit(Silver(spark, base).dre)


def cashflow_identity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Summed cash flows vs change in cash, allowing an exchange-rate effect."""
    return audit.cashflow_identity_audit(Silver(spark, base).dfc)


def reconcile_cash(spark: SparkSession, base: str) -> DataFrame:
    """Closing cash of the cash flow vs balance-sheet cash and investments."""
    lines = _by_table(Silver(spark, base).written_lines(codes=audit.CASH_CODES))
    return audit.reconcile_cash(lines["n1_dfc"], lines["n1_bp"])


def coverage_parity(spark: SparkSession, base: str) -> DataFrame:
    """Company-dates in the balance sheet only, the income statement only, or both."""
    lines = _by_table(Silver(spark, base).written_lines())
    return audit.coverage_parity(lines["n1_bp"], lines["n1_dre"])


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every repeated (company, name, date, code, label) group per curated table."""
    return audit.duplicate_keys(Silver(spark, base).lines_with("DENOM_CIA", "DS_CONTA"))


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows, company-dates and share per identity status per curated table."""
    return audit.status_distribution(Silver(spark, base).lines_with())


def flag_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows and share per (rebuilt, normalised) flag pair per curated table."""
    return audit.flag_distribution(Silver(spark, base).lines_with())


def leaf_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows, codes and share of leaf and parent lines per curated table."""
    return audit.leaf_distribution(Silver(spark, base).lines_with())


def verdict_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each verdict of the three filing audits."""
    lines = _by_table(Silver(spark, base).written_lines("DENOM_CIA"))
    return audit.verdict_summary(
        {
            "balanco_raiz": audit.root_balance_audit(lines["n1_bp"]),
            "fluxo_caixa": audit.cashflow_identity_audit(lines["n1_dfc"]),
            "caixa": audit.reconcile_cash(lines["n1_dfc"], lines["n1_bp"]),
        }
    )


def worst_unbalanced_filings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 balance-sheet company-dates with the largest root imbalance."""
    return audit.worst_unbalanced_filings(root_balance_audit(spark, base), 20)


def diverging_cash_flows(spark: SparkSession, base: str) -> DataFrame:
    """All diverging cash-flow company-dates, largest gap first."""
    return audit.diverging_cash_flows(cashflow_identity_audit(spark, base))


def held_for_sale_cash(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest cash gaps explained as cash held for sale."""
    return audit.held_for_sale_cash(reconcile_cash(spark, base), 10)


# The filing the analysis drills into, and the cash-flow codes it shows.
DRILLDOWN_COMPANY = "09.999.901/0001-04"
DRILLDOWN_DATE = "2010-12-31"
DRILLDOWN_CODES = ("6.01", "6.02", "6.03", "6.04", "6.05", "6.05.01", "6.05.02")


def filing_drilldown(spark: SparkSession, base: str) -> DataFrame:
    """Chosen cash-flow accounts of one filing."""
    return audit.filing_drilldown(Silver(spark, base).dfc, DRILLDOWN_COMPANY, DRILLDOWN_DATE, DRILLDOWN_CODES)


def quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Twenty data-quality gates over the three curated tables."""
    return scorecard.quality_scorecard(Silver(spark, base).written_lines(*scorecard.LINE_COLUMNS))


def unbalanced_latest_balance_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Eligible companies' latest balance sheets whose roots do not balance."""
    lines = consolidate.latest_scaled_lines(load(spark, base, FILING_LINES), load(spark, base, REGISTRY))
    lines = lines.filter(F.col("_origem_tabela").isin("dfp_cia_aberta_bpa_con", "dfp_cia_aberta_bpp_con"))
    return audit.unbalanced_roots(lines)


def sector_validation_rates(spark: SparkSession, base: str) -> DataFrame:
    """Identity pass rate per sector and statement."""
    return identities.validation_rates_by(Silver(spark, base).lines_with(), "SETOR_ATIV")


def yearly_validation_rates(spark: SparkSession, base: str) -> DataFrame:
    """Identity pass rate per reference year and statement."""
    return identities.validation_rates_by(Silver(spark, base).lines_with(), "DT_REFER_ANO")


def company_statement_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Years covered by each curated statement per company."""
    return audit.company_statement_coverage(Silver(spark, base).lines_with())


# --- landing and load ledger ---------------------------------------------------


def _landing_files(spark: SparkSession, base: str) -> DataFrame:
    return landing.landing_files(load(spark, base, LANDING))


def pending_archives(spark: SparkSession, base: str) -> DataFrame:
    """Landing paths and whether each still needs loading, given the ledger."""
    return landing.pending_archives(load(spark, base, LANDING), load(spark, base, LEDGER))


def read_archive_members(spark: SparkSession, base: str) -> DataFrame:
    """Inventory of every landing file: members read, ignored, unreadable files."""
    return landing.archive_inventory(archives.parse_landing(_landing_files(spark, base)))


def split_malformed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Records kept, padded and rejected per readable CSV member; the rejected ones go to a table of their own."""
    counts, rejected = landing.split_malformed(archives.parse_landing(_landing_files(spark, base)))
    replace_table(rejected, f"{run_folder(spark, 'rejected')}/{landing.REJECTED_TABLE}")
    return counts


def route_members(spark: SparkSession, base: str) -> DataFrame:
    """Raw target table of every CSV member of the landing and annual archives and statement lines."""
    files = _landing_files(spark, base).unionByName(landing.landing_files(load(spark, base, ANNUAL)))
    parsed = archives.parse_landing(files, headers_only=True)
    return landing.route_members(parsed, load(spark, base, FILING_LINES))


def detect_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Members whose header brings columns their target table did not have yet."""
    headers = landing.member_headers(archives.parse_landing(_landing_files(spark, base), headers_only=True))
    return landing.schema_drift(headers).select("arquivo_origem", "membro", "tabela_destino", "colunas_novas")


def ledger_file_status(spark: SparkSession, base: str) -> DataFrame:
    """Per file of the load ledger: events, last level and time, success, drift, rows."""
    return landing.ledger_file_status(load(spark, base, LEDGER))


def _ingest(spark: SparkSession, base: str, feed: str, deliveries: str = LANDING, ledger: str = LEDGER) -> DataFrame:
    layout = ingest.IngestLayout(run_folder(spark, f"ingest-{feed.lower()}"))
    return ingest.ingest_feed(spark, load(spark, base, deliveries), load(spark, base, ledger), feed, layout)


def ingest_itr_archives(spark: SparkSession, base: str) -> DataFrame:
    """Land pending quarterly-statement archives into raw tables."""
    return _ingest(spark, base, "ITR")


def ingest_fre_archives(spark: SparkSession, base: str) -> DataFrame:
    """Land pending reference-form archives into raw tables."""
    return _ingest(spark, base, "FRE")


def ingest_dfp_archives(spark: SparkSession, base: str) -> DataFrame:
    """Land pending annual-statement archives into raw tables."""
    return _ingest(spark, base, "DFP", ANNUAL, ANNUAL_LEDGER)


def ingest_registry_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Land pending company-registry snapshots into the raw registry table."""
    return _ingest(spark, base, "CAD")


def curate_all_steps(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole curation into a fresh layer folder; rows per written table."""
    from .plans.pipeline import LayerLayout, run_curation

    layout = LayerLayout(run_folder(spark, "curation"))
    root = base.rstrip("/")
    return run_curation(spark, f"{root}/{FILING_LINES}.parquet", f"{root}/{REGISTRY}.parquet", layout)


# --- streaming ------------------------------------------------------------------


def upsert_restated_filings(spark: SparkSession, base: str) -> DataFrame:
    """Stream statement lines into a table of each filing's latest current lines."""
    from .schemas import RAW_STATEMENT_COLUMNS
    from .streaming.upsert import read_latest, upsert_stream

    root = run_folder(spark, "upsert")
    query = upsert_stream(spark, f"{base.rstrip('/')}/{FILING_LINES}.parquet", f"{root}/target", f"{root}/checkpoint")
    query.awaitTermination()
    return read_latest(spark, f"{root}/target", [*RAW_STATEMENT_COLUMNS, "_origem_tabela"])


def ingest_landing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream landing files into raw tables, each path once; rows per (path, target)."""
    from .streaming.landing import landing_stream, loaded_files

    root = run_folder(spark, "landing-stream")
    layout = ingest.IngestLayout(f"{root}/bronze")
    query = landing_stream(spark, f"{base.rstrip('/')}/{LANDING}.parquet", layout, f"{root}/checkpoint")
    query.awaitTermination()
    return loaded_files(spark, layout)


def pending_years(spark: SparkSession, base: str, last: int = 2025) -> DataFrame:
    """Yearly archives of all feeds that were never delivered or never loaded."""
    files = load(spark, base, LANDING).unionByName(load(spark, base, ANNUAL))
    ledger = load(spark, base, LEDGER).unionByName(load(spark, base, ANNUAL_LEDGER))
    return landing.pending_years(files, ledger, presets.DEFAULT_FIRST_YEAR, last)


def approved_tables(spark: SparkSession, base: str) -> DataFrame:
    """Whether each curated table passes all its gates, and the gates it fails."""
    return scorecard.approved_tables(quality_scorecard(spark, base))


def financial_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Margins, liquidity, debt, return and growth per eligible company and reference date."""
    return indicators.statement_indicators(Silver(spark, base).lines_with().filter(F.col("GRUPO_DFP_TRATADO").isin("BP", "DRE")))


def sector_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """Each company's indicators beside those of its sector in the same year."""
    return indicators.sector_benchmarks(financial_indicators(spark, base))


def value_added_distribution(spark: SparkSession, base: str) -> DataFrame:
    """How each eligible company's added value is split among staff, government, lenders and owners."""
    return indicators.value_added_distribution(_lines_of(spark, base, "DVA"))


QUARTERLY_BALANCE = "itr_cia_aberta_bpa_con"
QUARTERLY_INCOME = "itr_cia_aberta_dre_con"


def quarterly_results(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly revenue, profit and cash of eligible companies from all delivered quarterly archives."""
    files = _landing_files(spark, base).filter(F.col("dataset") == "ITR")
    columns = ["CNPJ_CIA", "DT_REFER", "VERSAO", "ESCALA_MOEDA", "ORDEM_EXERC", "CD_CONTA", "VL_CONTA"]
    lines = ingest.landed_lines(spark, files, (QUARTERLY_BALANCE, QUARTERLY_INCOME), columns)
    lines = normalize.restrict_to_companies(lines, universe.select_eligible(load(spark, base, REGISTRY)))
    lines = normalize.latest_version(lines.filter(F.col("ORDEM_EXERC") == presets.CURRENT_PERIOD))
    return indicators.quarterly_results(normalize.normalize_amounts(lines), QUARTERLY_BALANCE, QUARTERLY_INCOME)


#: The earlier of the two compared curation runs sees lines loaded before this day.
EARLIER_RUN = "2025-03-01"


def curated_table_drift(spark: SparkSession, base: str) -> DataFrame:
    """Rows added, removed and changed per filing since the earlier curation run."""
    earlier, later = Silver(spark, base, loaded_before=EARLIER_RUN), Silver(spark, base)
    return revisions.line_revisions(earlier.lines_with("DS_CONTA"), later.lines_with("DS_CONTA"))


def refresh_curated_tables(spark: SparkSession, base: str) -> DataFrame:
    """Land pending annual archives, curate again, and report each table's rows before and after."""
    from .plans.pipeline import LayerLayout, refresh_curated

    root, folder = run_folder(spark, "refresh"), base.rstrip("/")
    return refresh_curated(
        spark,
        load(spark, base, ANNUAL),
        load(spark, base, ANNUAL_LEDGER),
        f"{folder}/{FILING_LINES}.parquet",
        f"{folder}/{REGISTRY}.parquet",
        ingest.IngestLayout(f"{root}/landing"),
        LayerLayout(f"{root}/layers"),
    )


def _deliveries(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """All files of a feed, loaded or not; each has a name of its own, as a path may be delivered again."""
    tables = [load(spark, base, t).withColumn("lote", F.concat_ws("/", F.lit(t), "archive_id", "lote")) for t in (LANDING, EXTRA)]
    return landing.landing_files(tables[0].unionByName(tables[1])).filter(F.col("dataset") == feed)


def company_history(spark: SparkSession, base: str) -> DataFrame:
    """Each company's registry entry over time, from all delivered snapshots."""
    files = _deliveries(spark, base, "CAD")
    lines = ingest.landed_lines(spark, files, ("cad_cia_aberta",), ["CNPJ_CIA", "DT_REG", *history.REGISTRY_STATE])
    snapshots = files.select("arquivo_origem", "published_at")
    return history.company_history(lines.join(snapshots, "arquivo_origem"), snapshots)


def auditor_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a company's auditors, from all delivered reference forms."""
    columns = {"CNPJ_Companhia": "CNPJ_CIA", "Data_Referencia": "DT_REFER", "Versao": "VERSAO", "CPF_CNPJ_Auditor": "auditor"}
    lines = ingest.landed_lines(spark, _deliveries(spark, base, "FRE"), ("fre_cia_aberta_auditor",), list(columns))
    return history.auditor_changes(lines.select(*[F.col(c).alias(name) for c, name in columns.items()]))


def restated_comparatives(spark: SparkSession, base: str) -> DataFrame:
    """Prior-period figures that differ from what the company reported for that period."""
    lines, registry = load(spark, base, FILING_LINES), load(spark, base, REGISTRY)

    def amounts(period: str) -> DataFrame:
        return materialise(curate.latest_lines(lines, registry, ("DT_FIM_EXERC",), period), "amounts")

    return revisions.restated_comparatives(amounts(presets.CURRENT_PERIOD), amounts(presets.PRIOR_PERIOD))


def trailing_year_results(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and profit of every quarter, the fourth included, and of the twelve months up to its end."""
    return indicators.trailing_year_results(quarterly_results(spark, base), financial_indicators(spark, base))


def publish_curated_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish the approved curated tables by year and return the manifest."""
    s = Silver(spark, base)
    lines = s.written_lines(*scorecard.LINE_COLUMNS)
    approvals = scorecard.approved_tables(scorecard.quality_scorecard(lines))
    return publish.publish_tables(spark, s.tables, approvals, run_folder(spark, "published"), _by_table(lines))
