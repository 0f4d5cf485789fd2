"""Company universe: eligibility, the company dimension and registry profiles.

The registry is small next to the statement lines, but it still grows with
the number of companies, so every operator here is a filter or a grouped
aggregate; windows only run over already-grouped rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..specs import FIVE_RULES, SIX_RULES, EligibilityRules


def _status_ok(rules: EligibilityRules) -> Column:
    # NULL status, market or phase fails: the comparison is NULL, not true.
    return F.coalesce(
        (F.col("SIT") == rules.status)
        & (F.col("TP_MERC") == rules.market)
        & (F.col("SIT_EMISSOR") == rules.phase),
        F.lit(False),
    )


def _sector_hit(pattern: str) -> Column:
    # A NULL sector matches no pattern, so it passes the exclusions.
    return F.coalesce(F.col("SETOR_ATIV").like(pattern), F.lit(False))


def eligible_condition(rules: EligibilityRules = SIX_RULES) -> Column:
    """True for registry rows of comparable, listed, operating companies."""
    cond = _status_ok(rules)
    for pattern in rules.sector_exclusions:
        cond = cond & ~_sector_hit(pattern)
    return cond


def select_eligible(registry: DataFrame, rules: EligibilityRules = SIX_RULES) -> DataFrame:
    """Eligible registry rows, all columns unchanged, repeated rows kept."""
    return registry.filter(eligible_condition(rules))


def eligible_ids(registry: DataFrame, rules: EligibilityRules = SIX_RULES) -> DataFrame:
    """Distinct eligible company ids, for semi-joins against statement lines."""
    return select_eligible(registry, rules).select("CNPJ_CIA").distinct()


def company_dimension(registry: DataFrame, rules: EligibilityRules = SIX_RULES) -> DataFrame:
    """One row per eligible company; the lowest non-NULL sector on conflict.

    Joining lines to this instead of the raw registry never multiplies lines,
    however often the registry lists a company.
    """
    return (
        select_eligible(registry, rules)
        .groupBy("CNPJ_CIA")
        .agg(F.min("SETOR_ATIV").alias("SETOR_ATIV"))
    )


def eligibility_funnel(registry: DataFrame, rules: EligibilityRules = FIVE_RULES) -> DataFrame:
    """Rows surviving each cumulative rule: universe, three statuses, sector patterns.

    One pass over the registry: every step is a cumulative ``count_if`` in a
    single aggregate, then the one-row result is turned into a row per step.
    """
    steps: list[Column] = [F.lit(True)]
    cond = F.lit(True)
    for c, value in (("SIT", rules.status), ("TP_MERC", rules.market), ("SIT_EMISSOR", rules.phase)):
        cond = cond & F.coalesce(F.col(c) == value, F.lit(False))
        steps.append(cond)
    for pattern in rules.sector_exclusions:
        cond = cond & ~_sector_hit(pattern)
        steps.append(cond)
    counts = registry.agg(*[F.count_if(s).alias(f"c{i}") for i, s in enumerate(steps)])
    rows = []
    for i in range(len(steps)):
        removed = F.lit(0).cast("bigint") if i == 0 else F.col(f"c{i - 1}") - F.col(f"c{i}")
        rows.append(
            F.struct(
                F.lit(i).alias("etapa"),
                F.col(f"c{i}").cast("bigint").alias("restantes"),
                removed.cast("bigint").alias("excluidas"),
                F.try_divide(F.col(f"c{i}") * 100.0, F.col("c0")).cast("double").alias("pct_inicial"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def excluded_sectors(registry: DataFrame, rules: EligibilityRules = FIVE_RULES) -> DataFrame:
    """Among rows passing the status rules, rows per sector hit by any pattern."""
    hit = F.lit(False)
    for pattern in rules.sector_exclusions:
        hit = hit | _sector_hit(pattern)
    return (
        registry.filter(_status_ok(rules) & hit)
        .groupBy("SETOR_ATIV")
        .agg(F.count(F.lit(1)).alias("empresas"))
    )


def _distinct_with_null(c: str) -> Column:
    # Exact distinct count where NULL counts as one more value.
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def universe_summary(companies: DataFrame) -> DataFrame:
    """Row count and distinct sectors, states, control types and categories."""
    return companies.agg(
        F.count(F.lit(1)).alias("empresas"),
        _distinct_with_null("SETOR_ATIV").cast("bigint").alias("setores"),
        _distinct_with_null("UF").cast("bigint").alias("ufs"),
        _distinct_with_null("CONTROLE_ACIONARIO").cast("bigint").alias("controles"),
        _distinct_with_null("CATEG_REG").cast("bigint").alias("categorias"),
    )


CATEGORY_COLUMNS = ("SETOR_ATIV", "UF", "CONTROLE_ACIONARIO", "CATEG_REG")


def _category_counts(companies: DataFrame, columns) -> DataFrame:
    long = companies.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("dimensao"), F.col(c).cast("string").alias("valor")) for c in columns])
        ).alias("kv")
    ).select("kv.*")
    grouped = long.groupBy("dimensao", "valor").agg(F.count(F.lit(1)).alias("empresas"))
    # The window runs over grouped rows only: one row per distinct value.
    total = F.sum("empresas").over(Window.partitionBy("dimensao"))
    return grouped.withColumn("pct", F.bround(F.col("empresas") * 100.0 / total, 1).cast("double"))


def category_distribution(companies: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Companies per value of each category column, with a share to 1 decimal."""
    return _category_counts(companies, columns).select("dimensao", "valor", "empresas", "pct")


def top_category(companies: DataFrame, columns=("SETOR_ATIV", "UF", "CONTROLE_ACIONARIO")) -> DataFrame:
    """Most frequent value per column; ties go to the lowest value, NULL last."""
    counts = _category_counts(companies, columns)
    rank = F.row_number().over(
        Window.partitionBy("dimensao").orderBy(F.desc("empresas"), F.asc_nulls_last("valor"))
    )
    return counts.withColumn("_r", rank).filter("_r = 1").select("dimensao", "valor", "empresas", "pct")
