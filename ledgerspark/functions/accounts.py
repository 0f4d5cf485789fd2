"""Dotted account-code expressions (materialised-path hierarchy)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_count(code: Column | str) -> Column:
    """Number of dot-separated segments; NULL for a NULL code."""
    return F.size(F.split(_col(code), "[.]"))


def digit_count(code: Column | str) -> Column:
    """Characters of the code other than '.' (``1.01.02`` -> 5)."""
    return F.length(F.replace(_col(code), F.lit("."), F.lit("")))


def code_prefix(code: Column | str, n: int | Column) -> Column:
    """The first ``n`` whole segments of the code."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.call_function("substring_index", _col(code), F.lit("."), n)


def parent_code(code: Column | str) -> Column:
    """The code minus its last segment; NULL for a root code."""
    code = _col(code)
    n = segment_count(code)
    return F.when(n > 1, code_prefix(code, n - 1))


def ancestors(code: Column | str) -> Column:
    """Array of structs (ANCESTRAL, NIVEL): every proper whole-segment prefix.

    ``1.01.02`` gives ``1`` (level 1) and ``1.01`` (level 2); a root gives an
    empty array.  ``sequence`` is only built when there is a parent, because
    ``sequence(1, 0)`` counts down.
    """
    code = _col(code)
    n = segment_count(code)
    levels = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        levels,
        lambda i: F.struct(code_prefix(code, i).alias("ANCESTRAL"), i.alias("NIVEL")),
    )
