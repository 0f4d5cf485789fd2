"""What changed between two runs of the curated tables, and between a year's report and the next one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import DECIMAL

FILING = ["tabela", "CNPJ_CIA", "DT_REFER"]


def table_revisions(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows added, removed and changed per filing between two runs, given table by table."""
    runs = [[frame.withColumn("tabela", F.lit(table)) for table, frame in tables.items()] for tables in (before, after)]
    return line_revisions(*[reduce(DataFrame.union, run) for run in runs])


def line_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added, removed and changed per filing, for filings with any difference; each run's lines have their table's name in ``tabela``.

    Rows with equal code, label and amount pair off one to one. Of what is left
    of a code, as many rows as both runs have are changed; the surplus was
    removed or added. Rows are counted, never paired by a join, so repeated
    lines do not multiply.
    """
    line = [*FILING, "CD_CONTA", "DS_CONTA", "VL_CONTA_TRATADO"]
    sides = [F.count_if(~F.col("_late")).alias("a"), F.count_if("_late").alias("b")]
    runs = before.select(*line, F.lit(False).alias("_late")).union(after.select(*line, F.lit(True)))
    rows = runs.groupBy(*line).agg(*sides)
    equal = F.least("a", "b")
    codes = rows.groupBy(*FILING, "CD_CONTA").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum(F.col("a") - equal).alias("left_a"), F.sum(F.col("b") - equal).alias("left_b")
    )
    changed = F.least("left_a", "left_b")
    filings = codes.groupBy(*FILING).agg(
        F.sum("a").alias("linhas_antes"),
        F.sum("b").alias("linhas_depois"),
        F.sum(F.col("left_b") - changed).alias("linhas_adicionadas"),
        F.sum(F.col("left_a") - changed).alias("linhas_removidas"),
        F.sum(changed).alias("linhas_alteradas"),
    )
    return filings.where("linhas_adicionadas + linhas_removidas + linhas_alteradas > 0")


COMPARED = ["_origem_tabela", "CNPJ_CIA", "DT_FIM_EXERC"]
COMPARATIVE = ["_origem_tabela", "CNPJ_CIA", "DT_REFER", "DT_FIM_EXERC"]


def restated_comparatives(reported: DataFrame, comparative: DataFrame, rounding: int = 1000) -> DataFrame:
    """Accounts whose prior-period figure in a filing differs from what the company reported for that period itself.

    A figure is the highest amount of an account, so repeated lines count once,
    and 0 where a side lacks the account. Gaps up to ``rounding`` are no
    restatement. Periods without a report of their own are not compared.
    """
    figure = F.max("VL_CONTA_TRATADO")
    none = F.lit(None).cast(DECIMAL)
    own = reported.select("_origem_tabela", "CNPJ_CIA", F.col("DT_REFER").alias("DT_FIM_EXERC"), "CD_CONTA", "VL_CONTA_TRATADO")
    own = own.groupBy(*COMPARED, "CD_CONTA").agg(figure.alias("valor_original"))
    later = comparative.groupBy(*COMPARATIVE, "CD_CONTA").agg(figure.alias("valor_reapresentado"))
    before = own.join(later.select(*COMPARATIVE).distinct(), COMPARED).withColumn("valor_reapresentado", none)
    after = later.join(own.select(*COMPARED).distinct(), COMPARED, "left_semi").withColumn("valor_original", none)
    sides = {side: F.coalesce(F.max(side), F.lit(0)).cast(DECIMAL).alias(side) for side in ("valor_original", "valor_reapresentado")}
    gap = (F.col("valor_reapresentado") - F.col("valor_original")).cast(DECIMAL)
    return (
        before.unionByName(after)
        .groupBy(*COMPARATIVE, "CD_CONTA")
        .agg(*sides.values())
        .withColumn("diferenca", gap)
        .where(F.abs("diferenca") > rounding)
    )
