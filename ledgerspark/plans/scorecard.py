"""Quality scorecard: twenty gates over the three curated statement tables.

Each gate is a one-row aggregate over an audit or a curated table; the rows
are unioned into one small frame.  A table is approved only when all of its
gates pass.  Only this frame of twenty rows is ever small enough to collect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import audit
from ..schemas import LINE_IDENTITY

FAILING_STATUS = {"BP": "DESEQUILIBRADO", "DRE": "INCONSISTENTE", "DFC": "INCONSISTENTE"}
STATUS_LIMIT_PCT = 5.0


def _gate(df: DataFrame, table: str, check: str, passed: Column) -> DataFrame:
    return df.agg(passed.alias("aprovado")).select(
        F.lit(table).alias("tabela"), F.lit(check).alias("verificacao"), F.coalesce("aprovado", F.lit(False)).alias("aprovado")
    )


def _line_gates(lines: DataFrame, failing: dict[str, str]) -> DataFrame:
    """The five gates that all tables have beside their equation, worked out for all tables together, also for one without a line."""
    amount, leaf = F.col("VL_CONTA_TRATADO"), F.col("IS_LEAF")
    counts = lines.groupBy("tabela").agg(
        (F.count_if(amount.isNull()) == 0).alias("volume"),
        (F.count_if(F.col("FLAG_RECONSTRUCAO")) < F.count(F.lit(1))).alias("reconstrucao"),
        ((F.count_if(leaf) > 0) & (F.count_if(~leaf) > 0)).alias("arvore"),
    )
    tables = lines.sparkSession.createDataFrame(list(failing.items()), "tabela string, _failing string")
    bad = audit.status_distribution(lines).join(tables, "tabela").filter(F.col("STATUS_MATH") == F.col("_failing"))
    statuses = bad.groupBy("tabela").agg((F.sum("pct_linhas") <= STATUS_LIMIT_PCT).alias("status"))
    duplicates = audit.duplicate_keys(lines).groupBy("tabela").agg((F.count(F.lit(1)) == 0).alias("duplicatas"))
    found = tables.join(counts, "tabela", "left").join(statuses, "tabela", "left").join(duplicates, "tabela", "left")
    without_rows = {"volume": False, "status": True, "reconstrucao": False, "arvore": False, "duplicatas": True}
    gates = [F.struct(F.lit(c).alias("verificacao"), F.coalesce(c, F.lit(v)).alias("aprovado")) for c, v in without_rows.items()]
    return found.select("tabela", F.inline(F.array(*gates)))


#: What the gates read of a curated line beside its figures.
LINE_COLUMNS = (*LINE_IDENTITY, "DS_CONTA")


def quality_scorecard(lines: DataFrame) -> DataFrame:
    """Rows (tabela, verificacao, aprovado): 6 gates for BP, 7 for DRE, 7 for DFC; ``lines`` are those of all three tables."""
    tables = {name: lines.filter(F.col("tabela") == name) for name in ("n1_bp", "n1_dre", "n1_dfc")}
    balance, income, cashflow = tables.values()
    codes = {"n1_bp": "BP", "n1_dre": "DRE", "n1_dfc": "DFC"}
    equation = {
        "n1_bp": (audit.root_balance_audit(balance), F.col("status") == "DESBALANCEADO"),
        "n1_dre": (
            audit.parent_child_audit(income),
            (F.col("status") == "DESBALANCEADO") & ~F.coalesce(F.col("FLAG_RECONSTRUCAO"), F.lit(False)),
        ),
        "n1_dfc": (audit.cashflow_identity_audit(cashflow), F.col("status") == "DIVERGE"),
    }
    gates = [_line_gates(lines, {name: FAILING_STATUS[codes[name]] for name in tables})]
    for name in tables:
        eq_df, failing = equation[name]
        gates.append(_gate(eq_df, name, "equacao", F.count_if(failing) == 0))
        if name == "n1_dre":
            parity = audit.coverage_parity(balance, income)
            gates.append(
                _gate(parity, name, "cobertura",
                      F.sum(F.when(F.col("categoria").isin("so_bp", "so_dre"), F.col("pares")).otherwise(0)) == 0)
            )
        if name == "n1_dfc":
            cash = audit.reconcile_cash(cashflow, balance)
            gates.append(_gate(cash, name, "caixa", F.count_if(F.col("status") == "ERRO_RECONSTRUCAO") == 0))
    return reduce(DataFrame.unionByName, gates)


def approved_tables(scorecard: DataFrame) -> DataFrame:
    """One row per table: its gates, those passed, the names of the others, and whether all passed."""
    passed = F.col("aprovado")
    failed = F.sort_array(F.collect_list(F.when(~passed, F.col("verificacao"))))
    counts = scorecard.groupBy("tabela").agg(
        F.count(F.lit(1)).alias("verificacoes"), F.count_if(passed).alias("aprovadas"), failed.alias("reprovadas")
    )
    return counts.withColumn("aprovado", F.size("reprovadas") == 0)
