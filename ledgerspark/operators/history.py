"""What changed over time per company: registry entries between deliveries, auditors between reference forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..specs import PAIR_KEY
from .normalize import latest_version
from .numbering import number_rows
from .universe import eligible_condition

#: The registry columns whose change starts a new period.
REGISTRY_STATE = ("DENOM_SOCIAL", "SIT", "TP_MERC", "SIT_EMISSOR", "SETOR_ATIV", "CONTROLE_ACIONARIO")


def company_history(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per company and period in which all snapshots list it with the same state.

    ``entries`` are registry rows with the ``published_at`` of their snapshot;
    ``snapshots`` has one for every delivery, also for one that lists nobody.
    A period ends at the next snapshot, whichever companies that lists, and is
    open if there is none. Of a company's rows in one snapshot the latest
    registration counts.
    """
    numbered = number_rows(snapshots.select("published_at").distinct(), [F.col("published_at")], "_n")
    following = numbered.select((F.col("_n") - 1).alias("_n"), F.col("published_at").alias("_next"))
    listed = (
        entries.where(F.col("CNPJ_CIA").isNotNull())
        .groupBy("CNPJ_CIA", "published_at")
        .agg(F.max(F.struct("DT_REG", *REGISTRY_STATE)).alias("_entry"))
        .select("CNPJ_CIA", "published_at", F.struct(*[f"_entry.{c}" for c in REGISTRY_STATE]).alias("_state"))
        .join(numbered.join(following, "_n", "left").drop("_n"), "published_at")
    )
    by_company = Window.partitionBy("CNPJ_CIA").orderBy("published_at")
    goes_on = (F.lag("_next").over(by_company) == F.col("published_at")) & F.lag("_state").over(by_company).eqNullSafe(F.col("_state"))
    periods = (
        listed.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("_period", F.sum("_starts").over(by_company))
        .groupBy("CNPJ_CIA", "_period")
        .agg(
            F.min("published_at").cast("timestamp_ntz").alias("valido_de"),
            F.max_by("_next", "published_at").cast("timestamp_ntz").alias("valido_ate"),
            F.first("_state").alias("_state"),
        )
    )
    return periods.select("CNPJ_CIA", "valido_de", "valido_ate", "_state.*").withColumn("elegivel", eligible_condition())


def auditor_changes(forms: DataFrame) -> DataFrame:
    """Every date at which a company's auditors differ from those at its date before, and since when those had served.

    ``forms`` has a row per auditor of a reference form. Only the highest
    version of a company and date counts; dates without an auditor are skipped.
    """
    forms = latest_version(forms.where(F.col("CNPJ_CIA").isNotNull() & F.col("DT_REFER").isNotNull()), PAIR_KEY)
    dates = forms.where(F.col("auditor").isNotNull()).groupBy(*PAIR_KEY).agg(F.sort_array(F.collect_set("auditor")).alias("auditores_depois"))
    by_company = Window.partitionBy("CNPJ_CIA").orderBy("DT_REFER")
    dates = dates.withColumn("auditores_antes", F.lag("auditores_depois").over(by_company))
    changed = F.col("auditores_antes") != F.col("auditores_depois")
    start = F.when(F.col("auditores_antes").isNull() | changed, F.col("DT_REFER"))
    earlier = by_company.rowsBetween(Window.unboundedPreceding, -1)
    return (
        dates.withColumn("_start", start)
        .withColumn("desde", F.last("_start", ignorenulls=True).over(earlier))
        .where(changed)
        .select(*PAIR_KEY, "auditores_antes", "auditores_depois", "desde")
    )
