"""Statement-line normalisation: period, version, scale, typing, company filter.

Order matters and is fixed: current-period and equity-column
filters run before the latest-version pick, and zero amounts are dropped
after it, so a zero in the latest version never lets an older one back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions import (
    DECIMAL,
    classify_title,
    digit_count,
    iso_date,
    parse_amount,
    scale_amount,
    source_table,
    version_number,
)


def with_value(lines: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but the value is computed once per line, however many later filters and columns use it.

    Filters on a plain column repeat its whole expression each time. With the
    expressions here, that makes reading the lines several times slower.
    """
    return lines.select("*", F.explode(F.array(value)).alias("_value")).withColumn(name, F.col("_value")).drop("_value")


def tag_source_table(lines: DataFrame, tables=presets.STATEMENT_TABLES) -> DataFrame:
    """Add ``_origem_tabela`` and keep the given tables.

    It follows from the member name, unless a line already says which table it
    was landed in.
    """
    table = source_table(F.col("arquivo_membro"), tables)
    if "_origem_tabela" in lines.columns:
        table = F.coalesce("_origem_tabela", table)
    return with_value(lines, "_origem_tabela", table).filter(F.col("_origem_tabela").isin(*tables))


def current_period(lines: DataFrame, period: str = presets.CURRENT_PERIOD) -> DataFrame:
    """Lines of the current (or another) period; for the equity statement only its consolidated column."""
    is_equity = F.col("_origem_tabela") == presets.EQUITY_TABLE
    equity_ok = F.coalesce(F.col("COLUNA_DF").ilike(presets.EQUITY_TOTAL_COLUMN), F.lit(False))
    return lines.filter(F.col("ORDEM_EXERC") == period).filter(~is_equity | equity_ok)


def current_period_lines(filing_lines: DataFrame, period: str = presets.CURRENT_PERIOD) -> DataFrame:
    """Current lines of the seven consolidated tables, tagged with their table."""
    return current_period(tag_source_table(filing_lines), period)


def latest_version(
    lines: DataFrame,
    keys=("_origem_tabela", "CNPJ_CIA", "DT_REFER"),
    numeric: bool = True,
) -> DataFrame:
    """Keep every line of the highest version per key; unparseable never wins.

    Written as a grouped max joined back rather than a ranking window: the
    aggregate combines map-side to one row per key, and the join lets
    adaptive execution split a hot key (a large filer) across tasks, which a
    window partition cannot.  With ``numeric=False`` versions compare as text,
    so '9' beats '10'.
    """
    keys = list(keys)
    rank = version_number(F.col("VERSAO")) if numeric else F.col("VERSAO")
    ranked = lines.withColumn("_v", rank)
    best = ranked.groupBy(*keys).agg(F.max("_v").alias("_best"))
    return (
        ranked.join(best, keys, "inner")
        .filter(F.col("_v") == F.col("_best"))
        .drop("_v", "_best")
        .select(*lines.columns)
    )


def scale_amounts(lines: DataFrame) -> DataFrame:
    """Add the scaled decimal amount; every line stays."""
    amount = scale_amount(parse_amount(F.col("VL_CONTA")), F.col("ESCALA_MOEDA"), F.col("CD_CONTA"))
    return with_value(lines, "VL_CONTA_TRATADO", amount)


def has_amount() -> Column:
    """Lines whose scaled amount is not exactly 0; an unreadable one counts as an amount."""
    return ~F.col("VL_CONTA_TRATADO").eqNullSafe(F.lit(0).cast(DECIMAL))


def normalize_amounts(lines: DataFrame) -> DataFrame:
    """Add the scaled decimal amount and drop lines whose amount is exactly 0."""
    return scale_amounts(lines).filter(has_amount())


def restrict_to_companies(lines: DataFrame, company_ids: DataFrame, compat: bool = False) -> DataFrame:
    """Lines of listed companies only; a semi-join never multiplies lines.

    ``compat=True`` is the older inner join against the raw registry
    rows, which repeats a line once per registry row of its company.
    """
    if compat:
        return lines.join(company_ids.select("CNPJ_CIA"), "CNPJ_CIA", "inner").select(*lines.columns)
    return lines.join(company_ids.select("CNPJ_CIA"), "CNPJ_CIA", "left_semi")


def classify_statement(lines: DataFrame) -> DataFrame:
    """Add ``GRUPO_DFP_TRATADO``: BP, DRE, DFC, DRA, DMPL, DVA or VALIDAR."""
    titled = with_value(lines, "_title", F.upper(F.trim(F.col("GRUPO_DFP"))))
    return titled.withColumn("GRUPO_DFP_TRATADO", classify_title(F.col("_title"))).drop("_title")


def derive_periods(lines: DataFrame) -> DataFrame:
    """Add dates and years of the reference and period-end dates, and code digits."""
    ref = iso_date(F.col("DT_REFER"))
    end = iso_date(F.col("DT_FIM_EXERC"))
    return lines.withColumns(
        {
            "DT_REFER_TRATADO": ref,
            "DT_REFER_ANO": F.year(ref).cast("int"),
            "DT_FIM_EXERC_TRATADO": end,
            "DT_FIM_EXERC_ANO": F.year(end).cast("int"),
            "CD_CONTA_QTD_DIGITOS": digit_count(F.col("CD_CONTA")).cast("int"),
        }
    )
