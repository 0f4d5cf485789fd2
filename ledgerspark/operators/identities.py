"""Accounting identities checked per filing, and their pass rates.

Each identity is one grouped aggregate of conditional sums per filing.  It
combines map-side, so even a filing holding a large share of all lines is summed in
parallel before its single result row is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions import DECIMAL, segment_count
from ..specs import FILING_KEY, Identity, Term

PASSING = ("BALANCEADO", "CONSISTENTE")


def term_mask(term: Term) -> Column:
    """Lines that belong to the term."""
    code = F.col("CD_CONTA")
    if term.level is not None:
        return F.coalesce((segment_count(code) == term.level) & code.startswith(f"{term.root}."), F.lit(False))
    return F.coalesce(code.isin(*term.codes), F.lit(False))


def _verdict(identity: Identity, terms: dict[str, tuple[Column, Column]]) -> Column:
    # ``terms`` has each term's sum and number of lines.
    total = reduce(lambda a, b: a + b, [terms[t.name][0] * t.sign for t in identity.terms])
    complete = reduce(lambda a, b: a & b, [terms[t.name][1] > 0 for t in identity.terms if t.required], F.lit(True))
    return _status(identity, total, complete)


def _status(identity: Identity, total: Column, complete: Column) -> Column:
    return (
        F.when(~complete, F.lit(identity.no_data))
        .when(F.abs(total) < identity.tolerance, F.lit(identity.passed))
        .otherwise(F.lit(identity.failed))
    )


def with_identity_status(accounts: DataFrame, amount: str, identity: Identity, keys=FILING_KEY) -> DataFrame:
    """Accounts with the ``STATUS_MATH`` of their filing; one row per filing and account, whose amount is the sum of its lines."""
    filing = Window.partitionBy(*keys)
    terms = {
        t.name: (F.sum(F.when(term_mask(t), F.col(amount)).otherwise(F.lit(0))).over(filing).cast(DECIMAL), F.count_if(term_mask(t)).over(filing))
        for t in identity.terms
    }
    return accounts.withColumn("STATUS_MATH", _verdict(identity, terms))


def with_statuses(lines: DataFrame, identities: dict[str, Identity], keys=FILING_KEY) -> DataFrame:
    """Lines of several statements with the ``STATUS_MATH`` of their filing, by the identity of each one's statement.

    Every line brings its signed amount and one bit per term that it belongs to,
    so a filing is summed in one pass, however many terms the identities have.
    """
    statement, amount = F.col("GRUPO_DFP_TRATADO"), F.coalesce(F.col("VL_CONTA_TRATADO"), F.lit(0))
    nothing = F.lit(0).cast(DECIMAL)
    signed, bits = nothing, F.lit(0)
    for code, identity in identities.items():
        masks = [F.when(term_mask(t), F.lit(1)).otherwise(F.lit(0)) for t in identity.terms]
        sign = reduce(lambda a, b: a + b, [m * t.sign for m, t in zip(masks, identity.terms)])
        bits = F.when(statement == code, reduce(lambda a, b: a + b, [m * (1 << i) for i, m in enumerate(masks)])).otherwise(bits)
        signed = F.when(statement == code, F.when(sign == 0, nothing).otherwise((amount * sign).cast(DECIMAL))).otherwise(signed)
    filing = Window.partitionBy(*keys, "GRUPO_DFP_TRATADO")
    found = lines.withColumns({"_total": F.sum(signed).over(filing), "_terms": F.bit_or(bits).over(filing)})
    status = F.lit(None).cast("string")
    for code, identity in identities.items():
        required = sum(1 << i for i, t in enumerate(identity.terms) if t.required)
        complete = F.col("_terms").bitwiseAND(F.lit(required)) == required
        status = F.when(statement == code, _status(identity, F.col("_total"), complete)).otherwise(status)
    return found.withColumn("STATUS_MATH", status).drop("_total", "_terms")


def identity_status(lines: DataFrame, identity: Identity, keys=FILING_KEY) -> DataFrame:
    """One row per filing with ``STATUS_MATH``.

    A term is the sum of its lines' amounts (NULL counts 0).  A filing that
    lacks a line of a required term has no data; otherwise it passes when the
    signed total is strictly within the tolerance.
    """
    keys = list(keys)
    amount = F.coalesce(F.col("VL_CONTA_TRATADO"), F.lit(0))
    aggs = []
    for t in identity.terms:
        m = term_mask(t)
        aggs.append(F.sum(F.when(m, amount).otherwise(F.lit(0))).cast(DECIMAL).alias(f"_t_{t.name}"))
        aggs.append(F.count_if(m).alias(f"_n_{t.name}"))
    per_filing = lines.groupBy(*keys).agg(*aggs)
    status = _verdict(identity, {t.name: (F.col(f"_t_{t.name}"), F.col(f"_n_{t.name}")) for t in identity.terms})
    return per_filing.select(*keys, status.alias("STATUS_MATH"))


def rate_of(statuses: DataFrame, group_cols) -> DataFrame:
    """Passing and testable filings per group, and the pass percentage (0 if none)."""
    status = F.col("STATUS_MATH")
    approved = F.count_if(status.isin(*PASSING))
    testable = F.count_if(~status.eqNullSafe(F.lit(presets.NO_DATA)))
    return statuses.groupBy(*group_cols).agg(
        approved.cast("bigint").alias("aprovados"),
        testable.cast("bigint").alias("testaveis"),
        F.coalesce(F.try_divide(approved * 100.0, testable), F.lit(0.0)).cast("double").alias("pct_validacao"),
    )


def validation_rate(statuses_by_statement: dict[str, DataFrame]) -> DataFrame:
    """One row per statement from per-filing statuses, also where a statement has no filing."""
    parts = [s.select(F.lit(code).alias("demonstracao"), "STATUS_MATH") for code, s in statuses_by_statement.items()]
    rates = rate_of(reduce(DataFrame.unionByName, parts), ["demonstracao"])
    every = rates.sparkSession.createDataFrame([(code,) for code in statuses_by_statement], "demonstracao string")
    return every.join(rates, "demonstracao", "left").fillna(0)


def filing_statuses(curated: DataFrame, extra=(), keys=FILING_KEY) -> DataFrame:
    """Distinct (filing, extra columns, status) of a curated table."""
    return curated.select(*keys, *extra, "STATUS_MATH").distinct()


def validation_rates_by(curated: DataFrame, column: str) -> DataFrame:
    """Pass rate per (column, statement) over the lines of all curated statements; the column is a property of the filing."""
    statuses = filing_statuses(curated, [column, "GRUPO_DFP_TRATADO"])
    return rate_of(statuses.withColumnRenamed("GRUPO_DFP_TRATADO", "demonstracao"), [column, "demonstracao"])
