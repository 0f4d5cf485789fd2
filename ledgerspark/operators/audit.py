"""Data-quality audits over the curated statement tables.

Every audit is a grouped aggregate (combined map-side) followed by a verdict
expression.  Distributions use a window only over their few grouped rows;
top-k lists are ordered with explicit tie-breakers so results are stable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import DECIMAL, ancestors, digit_count
from .numbering import number_rows


def _amount() -> Column:
    return F.col("VL_CONTA_TRATADO")


def _sum_code(code: str | tuple[str, ...]) -> Column:
    codes = (code,) if isinstance(code, str) else code
    return F.sum(F.when(F.col("CD_CONTA").isin(*codes), _amount()))


def _share(count_col: str, partition: list[str], digits: int = 2) -> Column:
    # Percentage of the partition total, half away from zero; grouped rows only.
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    return F.round(F.col(count_col) * 100.0 / total, digits).cast("double")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table_profile(lines: DataFrame, tables) -> DataFrame:
    """Rows, distinct companies/dates/codes, date range and NULL amounts per table, also where a table has no line."""
    found = lines.groupBy("tabela").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("CNPJ_CIA").alias("empresas"),
        F.count_distinct("DT_REFER").alias("datas"),
        F.count_distinct("CD_CONTA").alias("contas"),
        F.min("DT_REFER_TRATADO").alias("primeira_data"),
        F.max("DT_REFER_TRATADO").alias("ultima_data"),
        F.count_if(_amount().isNull()).alias("valores_nulos"),
    )
    every = lines.sparkSession.createDataFrame([(name,) for name in tables], "tabela string")
    return every.join(found, "tabela", "left").fillna(0)


def root_balance_audit(balance: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Root assets ``1`` vs root liabilities and equity ``2`` per company, name and date."""
    agg = balance.groupBy("CNPJ_CIA", "DENOM_CIA", "DT_REFER").agg(
        F.coalesce(_sum_code("1"), F.lit(0)).cast(DECIMAL).alias("ativo_total"),
        F.coalesce(_sum_code("2"), F.lit(0)).cast(DECIMAL).alias("passivo_total"),
    )
    diff = (F.col("ativo_total") - F.col("passivo_total")).cast(DECIMAL)
    return agg.withColumn("diferenca", diff).withColumn(
        "status", F.when(F.abs(F.col("diferenca")) <= tolerance, "OK").otherwise("DESBALANCEADO")
    )


def unbalanced_roots(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Company-dates of balance-sheet lines whose roots differ by more than the tolerance."""
    agg = lines.groupBy("CNPJ_CIA", "DT_REFER").agg(
        F.coalesce(_sum_code("1"), F.lit(0)).cast(DECIMAL).alias("ativo_total"),
        F.coalesce(_sum_code("2"), F.lit(0)).cast(DECIMAL).alias("passivo_total"),
    )
    return agg.withColumn("diferenca", (F.col("ativo_total") - F.col("passivo_total")).cast(DECIMAL)).filter(
        F.abs(F.col("diferenca")) > tolerance
    )


def parent_child_audit(income: DataFrame, tolerance: float = 1000) -> DataFrame:
    """Each parent vs the sum of its direct children (two more digits), per company-date.

    Children are distinct lines and each counts once, however many lines the
    parent has.  Children are found by exploding each code's ancestors, an
    equi-join instead of a prefix theta-join.
    """
    pair = ["CNPJ_CIA", "DT_REFER"]
    children = (
        income.select(*[c for c in schemas.LINE_IDENTITY if c in income.columns])
        .distinct()
        .select(*pair, "CD_CONTA", "VL_CONTA_TRATADO", F.inline(ancestors(F.col("CD_CONTA"))))
        .filter(digit_count(F.col("CD_CONTA")) - digit_count(F.col("ANCESTRAL")) == 2)
        .groupBy(*pair, F.col("ANCESTRAL").alias("CD_CONTA"))
        .agg(F.sum(F.coalesce(_amount(), F.lit(0))).cast(DECIMAL).alias("soma_filhos"))
    )
    parents = income.groupBy(*pair, "CD_CONTA").agg(
        F.min(_amount()).cast(DECIMAL).alias("valor_pai"),
        F.bool_or("FLAG_RECONSTRUCAO").alias("FLAG_RECONSTRUCAO"),
    )
    gap_ok = F.abs(F.col("valor_pai") - F.col("soma_filhos")) <= tolerance
    return (
        parents.join(children, [*pair, "CD_CONTA"], "inner")
        .withColumn("status", F.when(gap_ok, "OK").otherwise("DESBALANCEADO"))
        .select(*pair, "CD_CONTA", "valor_pai", "soma_filhos", "FLAG_RECONSTRUCAO", "status")
    )


def cashflow_identity_audit(cashflow: DataFrame, tolerance: float = 1, fx_pct: float = 1) -> DataFrame:
    """Summed flows ``6.01``-``6.04`` vs the change in cash ``6.05`` per company, name and date."""
    agg = cashflow.groupBy("CNPJ_CIA", "DENOM_CIA", "DT_REFER").agg(
        F.coalesce(_sum_code(("6.01", "6.02", "6.03", "6.04")), F.lit(0)).cast(DECIMAL).alias("fluxos"),
        F.coalesce(_sum_code("6.05"), F.lit(0)).cast(DECIMAL).alias("variacao"),
        F.bool_or("FLAG_RECONSTRUCAO").alias("reconstruido"),
    )
    flows, change = F.col("fluxos"), F.col("variacao")
    gap = F.col("gap")
    # gap / |change| * 100 <= pct, written without a division.
    fx = ~F.col("reconstruido") & (change != 0) & (gap * 100 <= F.abs(change) * fx_pct)
    status = (
        F.when((flows == 0) & (change == 0), "ZERADO")
        .when(gap <= tolerance, "OK")
        .when(fx, "EFEITO_CAMBIAL")
        .otherwise("DIVERGE")
    )
    return (
        agg.withColumn("gap", F.abs(flows - change).cast(DECIMAL))
        .withColumn("status", status)
        .select("CNPJ_CIA", "DENOM_CIA", "DT_REFER", "fluxos", "variacao", "gap", "reconstruido", "status")
    )


#: Accounts that ``reconcile_cash`` reads.
CASH_CODES = ("6.05.02", "1.01.01", "1.01.02")


def reconcile_cash(cashflow: DataFrame, balance: DataFrame, tolerance: float = 1000) -> DataFrame:
    """Closing cash ``6.05.02`` vs balance-sheet cash ``1.01.01`` and investments ``1.01.02``.

    A balance-sheet line without an amount counts as 0; both sums are NULL only
    where the company-date has neither code.
    """
    pair = ["CNPJ_CIA", "DT_REFER"]
    closing = (
        cashflow.filter(F.col("CD_CONTA") == "6.05.02")
        .groupBy(*pair)
        .agg(F.sum(_amount()).cast(DECIMAL).alias("saldo_final_dfc"), F.bool_or("FLAG_RECONSTRUCAO").alias("_rebuilt"))
    )
    code, amount = F.col("CD_CONTA"), F.coalesce(_amount(), F.lit(0))
    cash = (
        balance.filter(code.isin("1.01.01", "1.01.02"))
        .groupBy(*pair)
        .agg(
            F.sum(F.when(code == "1.01.01", amount).otherwise(F.lit(0))).cast(DECIMAL).alias("caixa_bp"),
            F.sum(F.when(code == "1.01.02", amount).otherwise(F.lit(0))).cast(DECIMAL).alias("aplicacoes_bp"),
        )
    )
    s, c1, c2 = F.col("saldo_final_dfc"), F.col("caixa_bp"), F.col("aplicacoes_bp")
    ceiling = c1 + c2 + tolerance
    rebuilt = F.col("_rebuilt")
    status = (
        F.when(c1.isNull(), "SEM_BP")
        .when(F.abs(s - c1) <= tolerance, "IDENTICO")
        .when((s > c1) & (s <= ceiling), "CPC03")
        .when(s < c1 - tolerance, "CAIXA_RESTRITO")
        .when((s > ceiling) & ~rebuilt, "CPC31")
        .when((s > ceiling) & rebuilt, "ERRO_RECONSTRUCAO")
        .otherwise("VERIFICAR")
    )
    return (
        closing.join(cash, pair, "left")
        .withColumn("diferenca", (s - c1).cast(DECIMAL))
        .withColumn("status", status)
        .select(*pair, "saldo_final_dfc", "caixa_bp", "aplicacoes_bp", "diferenca", "status")
    )


def coverage_parity(left: DataFrame, right: DataFrame, keys=("CNPJ_CIA", "DT_REFER"),
                    names=("so_bp", "so_dre", "ambos")) -> DataFrame:
    """Distinct key pairs on the left only, the right only, or both; always three rows."""
    keys = list(keys)
    tagged = left.select(*keys, F.lit(True).alias("_l"), F.lit(False).alias("_r")).unionByName(
        right.select(*keys, F.lit(False).alias("_l"), F.lit(True).alias("_r"))
    )
    per_pair = tagged.groupBy(*keys).agg(F.bool_or("_l").alias("_l"), F.bool_or("_r").alias("_r"))
    counts = per_pair.agg(
        F.count_if(F.col("_l") & ~F.col("_r")).alias("a"),
        F.count_if(~F.col("_l") & F.col("_r")).alias("b"),
        F.count_if(F.col("_l") & F.col("_r")).alias("c"),
    )
    rows = [F.struct(F.lit(n).alias("categoria"), F.col(c).cast("bigint").alias("pares")) for n, c in zip(names, "abc")]
    return counts.select(F.inline(F.array(*rows)))


DUPLICATE_KEY = ("CNPJ_CIA", "DENOM_CIA", "DT_REFER", "CD_CONTA", "DS_CONTA")


def duplicate_keys(lines: DataFrame, keys=DUPLICATE_KEY) -> DataFrame:
    """Every (company, name, date, code, label) group of a table with more than one row, most frequent first."""
    groups = lines.groupBy("tabela", *keys).agg(F.count(F.lit(1)).alias("linhas")).filter(F.col("linhas") > 1)
    return groups.orderBy(F.desc("linhas"), "tabela", *keys)


def status_distribution(lines: DataFrame) -> DataFrame:
    """Rows, company-dates and row share per ``STATUS_MATH`` in each table."""
    grouped = lines.groupBy("tabela", "STATUS_MATH").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("CNPJ_CIA", "DT_REFER").alias("empresas_datas")
    )
    return grouped.withColumn("pct_linhas", _share("linhas", ["tabela"]))


def flag_distribution(lines: DataFrame) -> DataFrame:
    """Rows and row share per (rebuilt, normalised) flag pair in each table."""
    grouped = lines.groupBy("tabela", "FLAG_RECONSTRUCAO", "FLAG_NORMALIZACAO").agg(F.count(F.lit(1)).alias("linhas"))
    return grouped.withColumn("pct_linhas", _share("linhas", ["tabela"]))


def leaf_distribution(lines: DataFrame) -> DataFrame:
    """Rows, distinct codes and row share of leaf and parent lines in each table."""
    grouped = lines.groupBy("tabela", "IS_LEAF").agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct("CD_CONTA").alias("contas"))
    return grouped.withColumn("pct_linhas", _share("linhas", ["tabela"]))


def verdict_summary(audits: dict[str, DataFrame]) -> DataFrame:
    """Count and share of each verdict per audit."""
    grouped = _union(
        [
            df.groupBy("status").agg(F.count(F.lit(1)).alias("quantidade")).withColumn("auditoria", F.lit(name))
            for name, df in audits.items()
        ]
    )
    return grouped.select(
        "auditoria", "status", F.col("quantidade").cast("bigint"), _share("quantidade", ["auditoria"]).alias("pct")
    )


def ranked(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """Top-k rows in a total order, numbered from 1 as ``posicao``.

    The plan is a bounded top-k (``TakeOrderedAndProject``), so the numbering
    window runs over at most k rows.
    """
    pos = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(pos.cast("int").alias("posicao"), *columns).orderBy("posicao")


def diverging_cash_flows(cashflow_audit: DataFrame) -> DataFrame:
    """All cash-flow company-dates whose flows diverge, largest gap first."""
    order = [F.col("gap").desc(), F.asc_nulls_last("CNPJ_CIA"), F.asc_nulls_last("DT_REFER"),
             F.asc_nulls_last("DENOM_CIA")]
    cols = ["CNPJ_CIA", "DENOM_CIA", "DT_REFER", "fluxos", "variacao", "gap"]
    diverging = cashflow_audit.filter(F.col("status") == "DIVERGE").select(*cols)
    return number_rows(diverging, order, "posicao").select("posicao", *cols).orderBy("posicao")


def worst_unbalanced_filings(root_audit: DataFrame, k: int = 20) -> DataFrame:
    """The k balance-sheet company-dates with the largest root imbalance."""
    order = [F.abs(F.col("diferenca")).desc(), F.asc_nulls_last("CNPJ_CIA"), F.asc_nulls_last("DT_REFER"),
             F.asc_nulls_last("DENOM_CIA")]
    cols = ["CNPJ_CIA", "DENOM_CIA", "DT_REFER", "ativo_total", "passivo_total", "diferenca"]
    return ranked(root_audit.filter(F.col("status") == "DESBALANCEADO"), order, k, cols)


def held_for_sale_cash(reconciliation: DataFrame, k: int = 10) -> DataFrame:
    """The k largest cash gaps explained as cash held in groups for sale."""
    order = [F.abs(F.col("diferenca")).desc(), F.asc_nulls_last("CNPJ_CIA"), F.asc_nulls_last("DT_REFER")]
    cols = ["CNPJ_CIA", "DT_REFER", "saldo_final_dfc", "caixa_bp", "aplicacoes_bp", "diferenca"]
    return ranked(reconciliation.filter(F.col("status") == "CPC31"), order, k, cols)


def filing_drilldown(cashflow: DataFrame, company: str, date: str, codes) -> DataFrame:
    """Chosen accounts of one filing: label, amount to 2 places, rebuilt flag."""
    return (
        cashflow.filter(
            (F.col("CNPJ_CIA") == company)
            & (F.col("DT_REFER_TRATADO") == F.lit(date).cast("date"))
            & F.col("CD_CONTA").isin(*codes)
        )
        .select(
            "CD_CONTA", "DS_CONTA", F.round(_amount(), 2).cast("decimal(28,2)").alias("valor"), "FLAG_RECONSTRUCAO"
        )
        .orderBy("CD_CONTA")
    )


def company_statement_coverage(lines: DataFrame, statements=("BP", "DRE", "DFC")) -> DataFrame:
    """Per company: distinct years covered by each statement and the span of years."""
    year = F.col("DT_REFER_ANO")
    return lines.groupBy("CNPJ_CIA").agg(
        *[
            F.count_distinct(F.when(F.col("GRUPO_DFP_TRATADO") == code, year)).cast("bigint").alias(f"anos_{code.lower()}")
            for code in statements
        ],
        F.min(year).cast("int").alias("primeiro_ano"),
        F.max(year).cast("int").alias("ultimo_ano"),
    )
