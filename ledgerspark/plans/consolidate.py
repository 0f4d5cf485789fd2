"""Consolidated statement table: current, latest, scaled, non-zero, typed lines.

Everything that needs other lines of a filing (its latest version, its company,
the account tree) is worked out on a few columns, merged to one row per filing
and account.  The full lines are only filtered and computed row by row; one
join with those rows then keeps the right ones.  All of it is lazy, so filters
and column choices of the readers reach the scans of the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators.hierarchy import account_tree
from ..operators.normalize import (
    classify_statement,
    current_period_lines,
    derive_periods,
    latest_version,
    normalize_amounts,
    restrict_to_companies,
)
from ..operators.universe import select_eligible
from ..specs import FILING_KEY, SIX_RULES, EligibilityRules


#: The consolidated table lies on disk in this order.
WRITE_KEY = ("_origem_tabela", "CNPJ_CIA", "DT_REFER", "CD_CONTA")


def latest_scaled_lines(
    filing_lines: DataFrame,
    registry: DataFrame | None = None,
    rules: EligibilityRules = SIX_RULES,
    numeric_versions: bool = True,
) -> DataFrame:
    """Current lines of the latest version, scaled, non-zero, of eligible companies."""
    lines = current_period_lines(filing_lines)
    if registry is not None:
        lines = restrict_to_companies(lines, select_eligible(registry, rules))
    lines = latest_version(lines, numeric=numeric_versions)
    return normalize_amounts(lines)


def current_company_lines(filing_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Current lines of eligible companies, otherwise as landed.

    They give the same consolidated table as all lines. A plan that reads the
    lines several times can write these few first and read those.
    """
    return restrict_to_companies(current_period_lines(filing_lines), select_eligible(registry))


def typed_lines(filing_lines: DataFrame) -> DataFrame:
    """Current lines of every version with statement type, dates and non-zero scaled amount, each computed from the line alone."""
    return derive_periods(classify_statement(normalize_amounts(current_period_lines(filing_lines))))


def keep_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """The lines whose (filing, code) is among the accounts and whose source table is in ``_tables``, with the accounts' columns."""
    kept = lines.join(accounts, [*FILING_KEY, "CD_CONTA"], "inner")
    return kept.filter(F.array_contains("_tables", F.col("_origem_tabela"))).drop("_tables")


def consolidate_statements(
    filing_lines: DataFrame,
    registry: DataFrame,
    rules: EligibilityRules = SIX_RULES,
    numeric_versions: bool = True,
    compat: bool = False,
) -> DataFrame:
    """The 23-column consolidated table over the seven annual statement tables.

    With ``compat=True`` a line is repeated for each registry row of its company.
    """
    latest = latest_scaled_lines(filing_lines, registry, rules, numeric_versions)
    accounts = account_tree(latest, depth=0, _tables=F.collect_set("_origem_tabela"))
    lines = typed_lines(filing_lines)
    if compat:
        lines = restrict_to_companies(lines, select_eligible(registry, rules), compat=True)
    return schemas.select_contract(keep_accounts(lines, accounts), schemas.CONSOLIDATED)


def order_statement(consolidated: DataFrame) -> DataFrame:
    """Rows ordered by source table, company, reference date and code as text."""
    return consolidated.select(
        "_origem_tabela", "CNPJ_CIA", "DT_REFER", "CD_CONTA", "VERSAO", "VL_CONTA_TRATADO"
    ).orderBy(
        F.asc_nulls_first("_origem_tabela"),
        F.asc_nulls_first("CNPJ_CIA"),
        F.asc_nulls_first("DT_REFER"),
        F.asc_nulls_first("CD_CONTA"),
    )


def write_order(consolidated: DataFrame) -> DataFrame:
    """Cluster each source table's rows by company, date and code for writing.

    Range-partitioning on the sort key and sorting within partitions gives
    ordered output files without funnelling rows through one task.
    """
    return consolidated.repartitionByRange(*WRITE_KEY).sortWithinPartitions(*WRITE_KEY)

