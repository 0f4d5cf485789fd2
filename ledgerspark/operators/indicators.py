"""Financial figures per company and reference date, and their growth over a year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions import iso_date
from ..functions.amounts import DECIMAL

COMPANY_DATE = ["CNPJ_CIA", "DT_REFER"]


def ratio(part: Column, whole: Column) -> Column:
    """A fraction; NULL when an operand is NULL or the divisor is zero."""
    return part.cast("double") / F.nullif(whole.cast("double"), F.lit(0.0))


def highest_amount(chosen: Column) -> Column:
    """The highest amount of the chosen lines, so repeated lines count once."""
    return F.max(F.when(chosen, F.col("VL_CONTA_TRATADO"))).cast(DECIMAL)


def growth_over_year(value: str) -> Column:
    """Growth of a column over the company's row exactly one calendar year earlier.

    Dates are read as numbers ``yyyymmdd``, in which a year is 10,000. Dates of
    another form than ``yyyy-mm-dd`` have no growth and are no earlier row.
    """
    day = F.date_format(iso_date(F.col("DT_REFER")), "yyyyMMdd").cast("int")
    year_before = Window.partitionBy("CNPJ_CIA").orderBy(day).rangeBetween(-10000, -10000)
    return F.when(day.isNotNull(), ratio(F.col(value), F.max(value).over(year_before)) - 1)


def financial_indicators(balance: DataFrame, income: DataFrame) -> DataFrame:
    """Main indicators of every company and date that has a curated balance sheet or income statement."""
    columns = [*COMPANY_DATE, "SETOR_ATIV", "DT_REFER_ANO", "CD_CONTA", "VL_CONTA_TRATADO"]
    statement = "GRUPO_DFP_TRATADO"
    return statement_indicators(balance.select(*columns, F.lit("BP").alias(statement)).union(income.select(*columns, F.lit("DRE"))))


def statement_indicators(lines: DataFrame) -> DataFrame:
    """The same indicators from one frame with the lines of both curated statements."""

    def amount(statement: str, code: str) -> Column:
        return highest_amount((F.col("GRUPO_DFP_TRATADO") == statement) & (F.col("CD_CONTA") == code))

    figures = lines.groupBy(*COMPANY_DATE).agg(
        F.max("SETOR_ATIV").alias("SETOR_ATIV"),
        F.max("DT_REFER_ANO").alias("DT_REFER_ANO"),
        amount("DRE", "3.01").alias("receita"),
        amount("DRE", "3.11").alias("lucro_liquido"),
        amount("BP", "1").alias("ativo_total"),
        amount("BP", "2.03").alias("patrimonio_liquido"),
        amount("DRE", "3.03").alias("_gross"),
        amount("BP", "1.01").alias("_current_assets"),
        amount("BP", "2.01").alias("_current_liabilities"),
    )
    revenue, profit, assets, equity = (F.col(c) for c in ("receita", "lucro_liquido", "ativo_total", "patrimonio_liquido"))
    return figures.select(
        *COMPANY_DATE,
        "SETOR_ATIV",
        "DT_REFER_ANO",
        revenue,
        profit,
        assets,
        equity,
        ratio(F.col("_gross"), revenue).alias("margem_bruta"),
        ratio(profit, revenue).alias("margem_liquida"),
        ratio(F.col("_current_assets"), F.col("_current_liabilities")).alias("liquidez_corrente"),
        ratio(assets - equity, assets).alias("endividamento"),
        ratio(profit, equity).alias("retorno_patrimonio"),
        growth_over_year("receita").alias("crescimento_receita"),
    )


def quarterly_results(lines: DataFrame, balance_table: str, income_table: str) -> DataFrame:
    """Revenue, gross result, profit and cash of every company and quarter with any line."""

    def amount(table: str, code: str) -> Column:
        return highest_amount((F.col("_origem_tabela") == table) & (F.col("CD_CONTA") == code))

    figures = lines.groupBy(*COMPANY_DATE).agg(
        amount(income_table, "3.01").alias("receita"),
        amount(income_table, "3.03").alias("resultado_bruto"),
        amount(income_table, "3.11").alias("lucro"),
        amount(balance_table, "1.01.01").alias("caixa"),
    )
    return figures.withColumn("crescimento_receita", growth_over_year("receita"))


def trailing_year_results(quarterly: DataFrame, annual: DataFrame) -> DataFrame:
    """Revenue and profit of each quarter and of the twelve months up to its end.

    The fourth quarter is the annual figure minus the other three. A sum that
    lacks a quarter is NULL. Dates that end no calendar quarter are left out.
    """
    day = F.col("DT_REFER")
    quarters = quarterly.where(day.rlike("^[0-9]{4}-(03-31|06-30|09-30)$")).select(*COMPANY_DATE, "receita", "lucro")
    years = annual.where(day.rlike("^[0-9]{4}-12-31$")).select(*COMPANY_DATE, "receita", F.col("lucro_liquido").alias("lucro"))
    number = day.substr(1, 4).cast("int") * 4 + F.floor(day.substr(6, 2).cast("int") / 3)
    in_order = Window.partitionBy("CNPJ_CIA").orderBy("_quarter")

    def total(name: str, first: int, last: int) -> Column:
        span = in_order.rangeBetween(first, last)
        return F.when(F.count(name).over(span) == last - first + 1, F.sum(name).over(span))

    def own(name: str) -> Column:
        return F.when(F.col("_quarter") % 4 == 0, F.col(name) - total(name, -3, -1)).otherwise(F.col(name)).cast(DECIMAL)

    names = ("receita", "lucro")
    figures = quarters.union(years).withColumn("_quarter", number.cast("int")).withColumns({name: own(name) for name in names})
    return figures.withColumns({f"{name}_12m": total(name, -3, 0).cast(DECIMAL) for name in names}).drop("_quarter")


#: Who shares in the value that a company adds, and the account that holds each part.
VALUE_ADDED = "7.07"
VALUE_SHARES = {"pessoal": "7.08.01", "impostos": "7.08.02", "terceiros": "7.08.03", "socios": "7.08.04"}


def value_added_distribution(lines: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """How each company's added value is split among staff, government, lenders and owners, per reference date.

    Takes the lines of the value-added statement. A part without a line is 0,
    as zero amounts are not kept; without a total there is no split.
    """
    parts = {name: F.coalesce(highest_amount(F.col("CD_CONTA") == code), F.lit(0)).cast(DECIMAL) for name, code in VALUE_SHARES.items()}
    total = highest_amount(F.col("CD_CONTA") == VALUE_ADDED).alias("valor_adicionado")
    shared = lines.groupBy(*COMPANY_DATE).agg(total, *[part.alias(name) for name, part in parts.items()])
    value = F.col("valor_adicionado")
    gap = F.abs(F.col("pessoal") + F.col("impostos") + F.col("terceiros") + F.col("socios") - value)
    return shared.select(
        "*",
        *[ratio(F.col(name), value).alias(f"pct_{name}") for name in parts],
        F.when(value.isNull(), presets.NO_DATA).when(gap < tolerance, "CONSISTENTE").otherwise("INCONSISTENTE").alias("status"),
    )


BENCHMARKS = ("margem_bruta", "margem_liquida", "liquidez_corrente", "endividamento", "retorno_patrimonio", "crescimento_receita")


def sector_benchmarks(figures: DataFrame, names: tuple[str, ...] = BENCHMARKS) -> DataFrame:
    """Each indicator of a company beside those of its sector in the same year: peers, median and place, highest first.

    A group holds the companies of one sector in one year, so it stays small
    however many lines they file.
    """
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("indicador"), F.col(n).alias("valor")) for n in names]))
    values = figures.where(F.col("SETOR_ATIV").isNotNull() & F.col("DT_REFER_ANO").isNotNull())
    values = values.select(*COMPANY_DATE, "SETOR_ATIV", "DT_REFER_ANO", each.alias("_each")).select("*", "_each.*").where(F.col("valor").isNotNull())
    peers = Window.partitionBy("SETOR_ATIV", "DT_REFER_ANO", "indicador")
    return values.select(
        *COMPANY_DATE,
        "indicador",
        "SETOR_ATIV",
        "DT_REFER_ANO",
        "valor",
        F.count(F.lit(1)).over(peers).alias("pares"),
        F.percentile("valor", F.lit(0.5)).over(peers).alias("mediana"),
        F.rank().over(peers.orderBy(F.desc("valor"))).cast("long").alias("posicao"),
    )
