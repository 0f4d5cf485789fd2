"""Curated statements: balance sheet, income and cash flow in one 29-column layout.

One function builds all three from a ``StatementSpec``.  What depends on other
lines of a filing (level labels, leaves, sums of children, identity status,
sector) is worked out per filing and account on a few columns.  The full lines
then meet it in a single join, whichever statement it is.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import DECIMAL, iso_date, version_number
from ..operators.hierarchy import (
    account_tree,
    canonical_label,
    canonicalize_labels,
    is_off,
    with_leaf_flags,
    with_leaf_sums,
    with_line_leaf_sums,
    with_rebuilt_amounts,
)
from ..operators.identities import term_mask, with_identity_status, with_statuses
from ..operators.normalize import (
    classify_statement,
    current_period_lines,
    derive_periods,
    has_amount,
    restrict_to_companies,
    scale_amounts,
)
from ..operators.universe import select_eligible
from ..presets import CURRENT_PERIOD
from ..specs import FILING_KEY, STATEMENTS, StatementSpec
from .consolidate import keep_accounts, typed_lines

KEYS = list(FILING_KEY)
#: What ``latest_lines`` always has of a line.
FIGURES = ["_origem_tabela", *KEYS, "CD_CONTA", "GRUPO_DFP_TRATADO", "VL_CONTA_TRATADO"]
LINE_ACCOUNT = ["_origem_tabela", *KEYS, "CD_CONTA", "GRUPO_DFP_TRATADO"]


def statement_with_sector(consolidated: DataFrame, dimension: DataFrame, statements=("BP", "DRE", "DFC")) -> DataFrame:
    """Lines of the given statements with their company's single sector.

    The dimension holds one row per company, so the inner join never
    multiplies lines; adaptive execution broadcasts it when it is small.
    """
    lines = consolidated.filter(F.col("GRUPO_DFP_TRATADO").isin(*statements))
    return lines.join(dimension.select("CNPJ_CIA", "SETOR_ATIV"), "CNPJ_CIA", "inner")


def statement_accounts(merged: DataFrame, dimension: DataFrame, spec: StatementSpec) -> DataFrame:
    """One row per filing and account of a statement, with all that a curated line takes from its filing.

    ``merged`` are all consolidated lines of the filings as ``merge_lines`` gives
    them, as any statement's account can make another one a parent; if they have
    their leaf flags already, the statement's own lines are enough.
    """
    own = F.col("GRUPO_DFP_TRATADO") == spec.code
    accounts = account_tree(
        merged,
        label=F.when(own, F.col("_label")),
        _tables=F.collect_set(F.when(own, F.col("_origem_tabela"))),
        _amount=F.sum(F.when(own, F.col("_amount"))).cast(DECIMAL),
        _each=F.collect_list(F.when(own, F.struct("_each", "_lines"))),
        **({"_leaf": F.bool_and("IS_LEAF")} if "IS_LEAF" in merged.columns else {}),
    ).filter(F.size("_tables") > 0)
    if "_leaf" in accounts.columns:
        accounts = accounts.withColumn("IS_LEAF", F.col("_leaf")).drop("_leaf")
    if spec.rebuild_parents:
        accounts = with_leaf_sums(accounts, KEYS, "_amount")
        # Every line is tested by itself, so each amount of an account is replaced or kept on its own.
        rebuilt = F.aggregate(
            "_each",
            F.lit(0).cast("decimal(38,10)"),
            lambda total, e: (total + F.when(is_off(e["_each"]), F.col("_sum")).otherwise(F.coalesce(e["_each"], F.lit(0))) * e["_lines"]).cast("decimal(38,10)"),
        )
        accounts = accounts.withColumn("_amount", rebuilt)
    return (
        with_identity_status(accounts.drop("_each"), "_amount", spec.identity)
        .drop("_amount")
        .join(dimension.select("CNPJ_CIA", "SETOR_ATIV"), "CNPJ_CIA", "inner")
    )


def merge_lines(lines: DataFrame, spec: StatementSpec) -> DataFrame:
    """Lines merged to one row per source table, filing, account, statement and label, and per amount where an identity tests rebuilt amounts.

    All statements merge alike, so that a reader of several does this once. The
    label is a key, not a minimum, as Spark would sort all lines for a minimum of text.
    """
    specs = {s.code: s for s in (*STATEMENTS, spec)}.values()
    statement, amount = F.col("GRUPO_DFP_TRATADO"), F.col("VL_CONTA_TRATADO")
    tested = [(statement == s.code) & term_mask(t) for s in specs if s.rebuild_parents for t in s.identity.terms]
    label = canonical_label(statement, F.col("DS_CONTA"), {s.code: s.labels for s in specs})
    known = [c for c in ("IS_LEAF",) if c in lines.columns]
    return lines.groupBy(*LINE_ACCOUNT, *known, F.when(has_amount(), label).alias("_label"), F.when(reduce(or_, tested), amount).alias("_each")).agg(
        F.sum(F.when(has_amount(), F.coalesce(amount, F.lit(0)))).alias("_amount"),
        F.count_if(has_amount()).alias("_lines"),
    )


def latest_merged_lines(filing_lines: DataFrame, registry: DataFrame, spec: StatementSpec) -> DataFrame:
    """Merged current lines of eligible companies in the latest version per source table, company and date.

    The lines are read once. The version is picked among merged lines, of which a
    company has few per date; lines of amount 0 count for it and are dropped then.
    """
    lines = restrict_to_companies(scale_amounts(classify_statement(current_period_lines(filing_lines))), select_eligible(registry))
    versions = Window.partitionBy("_origem_tabela", "CNPJ_CIA", "DT_REFER")
    version = version_number(F.col("VERSAO"))
    merged = merge_lines(lines, spec).repartition("CNPJ_CIA", "DT_REFER").withColumn("_best", F.max(version).over(versions))
    return merged.filter((version == F.col("_best")) & (F.col("_lines") > 0)).drop("_best")


def _curated(lines: DataFrame, accounts: DataFrame, spec: StatementSpec) -> DataFrame:
    lines = keep_accounts(lines.filter(F.col("GRUPO_DFP_TRATADO") == spec.code), accounts)
    lines = canonicalize_labels(lines, {spec.code: spec.labels})
    lines = with_rebuilt_amounts(lines) if spec.rebuild_parents else lines.withColumn("FLAG_RECONSTRUCAO", F.lit(False))
    lines = lines.withColumns(
        {
            "CONTA_NOME_COMPLETO": F.concat(F.col("CD_CONTA"), F.lit(" - "), F.col("DS_CONTA")),
            "ST_CONTA_FIXA_REPORTADA": F.col("ST_CONTA_FIXA") if spec.keep_fixed_marker else F.lit(None),
        }
    )
    return schemas.conform_schema(lines, schemas.CURATED)


def curate_statement(consolidated: DataFrame, dimension: DataFrame, spec: StatementSpec) -> DataFrame:
    """One curated statement from the consolidated table, of which only the statement's own lines are read."""
    own = consolidated.filter(F.col("GRUPO_DFP_TRATADO") == spec.code)
    return _curated(own.drop("IS_LEAF"), statement_accounts(merge_lines(own, spec), dimension, spec), spec)


def curate_filings(filing_lines: DataFrame, registry: DataFrame, dimension: DataFrame, spec: StatementSpec) -> DataFrame:
    """One curated statement straight from the raw lines, without a consolidated table in between.

    The lines are read twice: few columns for the accounts, then the full lines,
    which are shuffled once at most. Filters on company or date reach both scans.
    """
    accounts = statement_accounts(latest_merged_lines(filing_lines, registry, spec), dimension, spec)
    return _curated(typed_lines(filing_lines), accounts, spec)


def latest_lines(filing_lines: DataFrame, registry: DataFrame, columns=(), period: str = CURRENT_PERIOD) -> DataFrame:
    """Keys, amount and ``columns`` of eligible companies' lines in the latest version, without those of amount 0.

    The lines are read and shuffled once, to where their company and date are;
    no line depends on another company or date, so what follows only sorts them.
    They stay in as many parts as the session shuffles into. Parts merged by size are
    often one more than there are cores, and then all wait for the last one.
    """
    lines = current_period_lines(restrict_to_companies(filing_lines, select_eligible(registry)), period)
    lines = derive_periods(canonicalize_labels(scale_amounts(classify_statement(lines))))
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.select(*FIGURES, *[c for c in columns if c not in FIGURES]).repartition(parts, "CNPJ_CIA", "DT_REFER")
    version = F.col("_version")
    latest = version == F.max("_version").over(Window.partitionBy("CNPJ_CIA", "DT_REFER", "_origem_tabela"))
    lines = lines.withColumn("_version", version_number(F.col("VERSAO"))).withColumn("_latest", F.coalesce(latest, F.lit(False)))
    return lines.filter(F.col("_latest") & has_amount() & F.col("DT_REFER").isNotNull()).drop("_version", "_latest")


def lines_with_leaves(filing_lines: DataFrame, registry: DataFrame, columns=()) -> DataFrame:
    """The latest lines that have an account code, with their leaf flags."""
    return with_leaf_flags(latest_lines(filing_lines, registry, columns).filter(F.col("CD_CONTA").isNotNull()), KEYS)


def curated_lines(filing_lines: DataFrame, registry: DataFrame, dimension: DataFrame, columns=()) -> DataFrame:
    """The lines of all curated statements, each with its table's name in ``tabela``, for readers that need few columns.

    They have the keys, amount, flags, status, sector and year of the curated
    tables, and those of their other ``columns`` that follow from the line
    alone. All statements are worked out together from one reading of the lines.
    The sector joins from the left, as all lines are of eligible companies already;
    readers without it then need no join at all.
    """
    lines = lines_with_leaves(filing_lines, registry, ("FLAG_NORMALIZACAO", *columns))
    lines = lines.filter(F.col("GRUPO_DFP_TRATADO").isin(*[s.code for s in STATEMENTS]))
    lines = with_rebuilt_amounts(with_line_leaf_sums(lines, [s.code for s in STATEMENTS if s.rebuild_parents], KEYS)).drop("_sum")
    reference = iso_date(F.col("DT_REFER"))
    tables = F.create_map(*[F.lit(x) for s in STATEMENTS for x in (s.code, s.table)])
    return (
        with_statuses(lines, {s.code: s.identity for s in STATEMENTS}, KEYS)
        .join(dimension.select("CNPJ_CIA", "SETOR_ATIV"), "CNPJ_CIA", "left")
        .withColumns({"tabela": tables[F.col("GRUPO_DFP_TRATADO")], "DT_REFER_TRATADO": reference, "DT_REFER_ANO": F.year(reference)})
    )
