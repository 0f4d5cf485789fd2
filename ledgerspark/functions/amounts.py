"""Amount parsing and scaling on exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import presets

# Amounts are exact decimals with ten places throughout.
DECIMAL = "decimal(28,10)"


def to_decimal(c: Column) -> Column:
    """Cast back to the storage type after arithmetic widened the scale."""
    return c.cast(DECIMAL)


def parse_amount(text: Column) -> Column:
    """Trimmed text as a decimal; empty, 'N/D' or comma decimals give NULL."""
    return F.trim(text).try_cast(DECIMAL)


def truncate(amount: Column) -> Column:
    """Truncate toward zero (``-12.7`` -> ``-12``); ``floor`` would give -13.

    An amount has up to 18 digits before the point, which fit a long.
    """
    return amount.cast("bigint").cast("decimal(18,0)")


def scale_amount(
    amount: Column,
    scale: Column,
    code: Column,
    exempt_prefix: str = presets.SCALE_EXEMPT_PREFIX,
    word: str = presets.THOUSANDS_WORD,
    factor: int = presets.THOUSANDS_FACTOR,
) -> Column:
    """First match wins: exempt code unchanged; thousands truncated then scaled."""
    return (
        F.when(code.startswith(exempt_prefix), to_decimal(amount))
        .when(F.upper(F.trim(scale)).contains(word), to_decimal(truncate(amount) * F.lit(Decimal(factor))))
        .otherwise(to_decimal(amount))
    )
