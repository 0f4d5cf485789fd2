"""Account-tree operators over dotted codes (``1``, ``1.01``, ``1.01.02``).

The tree is a materialised path, so every parent/child question becomes an
equi-join: a line's proper prefixes are exploded (rows grow by tree depth
only) and matched against codes of the same filing.  No theta or prefix
joins, no collection of a filing's codes into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions import DECIMAL, ancestors, code_prefix, parent_code, segment_count
from ..specs import FILING_KEY

LEVEL_DEPTH = 5


def account_ancestors(codes: DataFrame) -> DataFrame:
    """One row per (code, proper ancestor, ancestor level) of distinct non-NULL codes."""
    return (
        codes.select("CD_CONTA")
        .filter(F.col("CD_CONTA").isNotNull())
        .distinct()
        .select("CD_CONTA", F.inline(ancestors(F.col("CD_CONTA"))))
        .select("CD_CONTA", "ANCESTRAL", F.col("NIVEL").cast("int"))
    )


def account_tree(lines: DataFrame, keys=FILING_KEY, label: Column | None = None, depth: int = LEVEL_DEPTH, **sums: Column) -> DataFrame:
    """One row per (filing, code): ``IS_LEAF``, the labels ``DS_NIVEL_1..depth`` above it, and further aggregates.

    A filing's codes are merged first and then read once in the order of the
    tree, where a code is followed by all that descend from it: a code is a
    leaf unless the next one descends from it, and the label of level n is that
    of the last code with n segments, if it is an ancestor. The order is a
    sort that spills, over no more rows than a filing has different codes.
    """
    keys = list(keys)
    label = F.lit(None).cast("string") if label is None else label
    codes = lines.groupBy(*keys, "CD_CONTA").agg(F.min(label).alias("_label"), *[c.alias(name) for name, c in sums.items()])
    path, level = F.col("_path"), F.size("_path")
    order = Window.partitionBy(*keys).orderBy("_path")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = {"IS_LEAF": F.coalesce(F.slice(F.lead("_path").over(order), 1, level) != path, F.lit(True))}
    for n in range(1, depth + 1):
        last = F.last(F.when(level == n, F.struct("_path", "_label")), ignorenulls=True).over(before)
        found[f"DS_NIVEL_{n}"] = F.when((level >= n) & (F.slice("_path", 1, n) == last["_path"]), last["_label"])
    return codes.withColumn("_path", F.split("CD_CONTA", "[.]")).withColumns(found).drop("_path", "_label")


def with_leaf_flags(lines: DataFrame, keys=FILING_KEY) -> DataFrame:
    """Every line with ``IS_LEAF``: whether no other code of its filing descends from its own.

    With the lowest character for the dots, a code is followed by all that
    descend from it. Repeated lines of an account share its flag.
    """
    tree = F.replace(F.col("CD_CONTA"), F.lit("."), F.lit("\0"))
    following = F.lead("_tree").over(Window.partitionBy(*keys).orderBy("_tree"))
    parent = F.coalesce(following.startswith(F.concat(F.col("_tree"), F.lit("\0"))), F.lit(False))
    return (
        lines.withColumn("_tree", tree)
        .withColumn("_parent", parent)
        .withColumn("IS_LEAF", ~F.bool_or("_parent").over(Window.partitionBy(*keys, "_tree")))
        .drop("_tree", "_parent")
    )


def leaf_flags(lines: DataFrame, keys=FILING_KEY) -> DataFrame:
    """One row per distinct (filing, code) with its leaf flag."""
    return account_tree(lines, keys, depth=0)


def canonical_label(statement: Column, label: Column, dictionaries=presets.LABELS_BY_STATEMENT) -> Column:
    """Whole-value, case-sensitive lookup per statement; unmapped labels pass."""
    expr = None
    for code, mapping in dictionaries.items():
        lookup = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
        hit = F.try_element_at(lookup, label)
        expr = F.when(statement == code, hit) if expr is None else expr.when(statement == code, hit)
    return F.coalesce(expr, label)


def canonicalize_labels(lines: DataFrame, dictionaries=presets.LABELS_BY_STATEMENT) -> DataFrame:
    """Replace ``DS_CONTA`` by its canonical label, keep the reported one, flag changes."""
    canonical = canonical_label(F.col("GRUPO_DFP_TRATADO"), F.col("DS_CONTA"), dictionaries)
    return lines.withColumns(
        {
            "DS_CONTA_REPORTADA": F.col("DS_CONTA"),
            "DS_CONTA": canonical,
            "FLAG_NORMALIZACAO": ~canonical.eqNullSafe(F.col("DS_CONTA")),
        }
    )


def _level_prefixes(codes: DataFrame, keys: list[str], depth: int) -> DataFrame:
    # One row per (key, code, n) for n up to min(depth, segments of the code).
    n = F.least(segment_count(F.col("CD_CONTA")), F.lit(depth))
    return codes.select(
        *keys,
        "CD_CONTA",
        F.inline(
            F.transform(
                F.sequence(F.lit(1), n),
                lambda i: F.struct(i.alias("_n"), code_prefix(F.col("CD_CONTA"), i).alias("_prefix")),
            )
        ),
    )


def _pivot_levels(prefixed: DataFrame, lookup: DataFrame, keys: list[str], depth: int) -> DataFrame:
    joined = prefixed.join(lookup, [*keys, "_prefix"], "left")
    return joined.groupBy(*keys, "CD_CONTA").agg(
        *[F.max(F.when(F.col("_n") == i, F.col("_label"))).alias(f"DS_NIVEL_{i}") for i in range(1, depth + 1)]
    )


def level_labels(lines: DataFrame, keys=FILING_KEY, depth: int = LEVEL_DEPTH) -> DataFrame:
    """``DS_NIVEL_1..depth`` per (statement, filing, code) from the filing's own labels.

    Level n is the canonical label of the same filing's line whose code is the
    first n segments; the lowest label if such lines differ; NULL if the code
    is shorter or the prefix has no line.
    """
    return account_tree(lines, ["GRUPO_DFP_TRATADO", *keys], F.col("DS_CONTA"), depth).drop("IS_LEAF")


def global_label_lookup(lines: DataFrame) -> DataFrame:
    """Statement-wide code -> label: the label first seen latest wins.

    "First seen" orders lines by (company, reference date); on a tie the
    lowest label wins.  The ranking window runs over distinct labels only.
    """
    firsts = lines.groupBy("GRUPO_DFP_TRATADO", "CD_CONTA", "DS_CONTA").agg(
        F.min(F.struct("CNPJ_CIA", "DT_REFER")).alias("_first")
    )
    rank = F.row_number().over(
        Window.partitionBy("GRUPO_DFP_TRATADO", "CD_CONTA").orderBy(
            F.desc("_first"), F.asc_nulls_last("DS_CONTA")
        )
    )
    return (
        firsts.withColumn("_r", rank)
        .filter("_r = 1")
        .select("GRUPO_DFP_TRATADO", F.col("CD_CONTA").alias("_prefix"), F.col("DS_CONTA").alias("_label"))
    )


def level_labels_global(lines: DataFrame, depth: int = LEVEL_DEPTH) -> DataFrame:
    """``DS_NIVEL_1..depth`` per (statement, code) from one statement-wide lookup."""
    lk = ["GRUPO_DFP_TRATADO"]
    codes = lines.select(*lk, "CD_CONTA").distinct()
    return _pivot_levels(_level_prefixes(codes, lk, depth), global_label_lookup(lines), lk, depth)


def leaf_descendant_sums(leaves: DataFrame, keys: list[str], amount: str = "VL_CONTA_TRATADO") -> DataFrame:
    """``_sum`` of the leaf amounts under every ancestor code of a filing; a NULL amount counts 0.

    The aggregate combines map-side, so a large filing never lands in one task.
    """
    return (
        leaves.select(*keys, F.inline(ancestors(F.col("CD_CONTA"))), F.coalesce(F.col(amount), F.lit(0)).alias("_amount"))
        .groupBy(*keys, F.col("ANCESTRAL").alias("CD_CONTA"))
        .agg(F.sum("_amount").cast(DECIMAL).alias("_sum"))
    )


def with_leaf_sums(accounts: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """Accounts with ``_sum``, the amounts of all leaves below them; NULL without any.

    ``accounts`` has one row per filing and code. Each goes on as itself and, if
    it is a leaf, to its ancestors, so the accounts are worked out once and not joined with themselves.
    """
    own = F.struct(F.col("CD_CONTA").alias("_to"), F.lit(True).alias("_own"))
    above = F.transform(ancestors(F.col("CD_CONTA")), lambda a: F.struct(a["ANCESTRAL"].alias("_to"), F.lit(False).alias("_own")))
    sent = accounts.select("*", F.inline(F.when(F.col("IS_LEAF") & F.col("CD_CONTA").isNotNull(), F.concat(F.array(own), above)).otherwise(F.array(own))))
    kept = [c for c in accounts.columns if c not in (*keys, "CD_CONTA")]
    return (
        sent.groupBy(*keys, F.col("_to").alias("CD_CONTA"))
        .agg(
            F.bool_or("_own").alias("_own"),
            *[F.first(F.when(F.col("_own"), F.col(c)), ignorenulls=True).alias(c) for c in kept],
            F.sum(F.when(~F.col("_own"), F.coalesce(F.col(amount), F.lit(0)))).cast(DECIMAL).alias("_sum"),
        )
        .filter("_own")
        .drop("_own")
    )


def with_line_leaf_sums(lines: DataFrame, statements: list[str], keys=FILING_KEY) -> DataFrame:
    """Lines with ``IS_LEAF``, and for those of some statements ``_sum``, the amounts of all leaf lines below in the same one; NULL without any.

    A leaf line goes on as itself and as an amount for each of its ancestors, so the lines are not joined with themselves.
    """
    below = F.col("GRUPO_DFP_TRATADO").isin(*statements) & F.col("IS_LEAF")
    own = F.array(F.struct(F.col("CD_CONTA").alias("_to"), F.lit(None).cast(DECIMAL).alias("_below")))
    amount = F.coalesce(F.col("VL_CONTA_TRATADO"), F.lit(0)).cast(DECIMAL)
    above = F.transform(ancestors(F.col("CD_CONTA")), lambda a: F.struct(a["ANCESTRAL"].alias("_to"), amount.alias("_below")))
    sent = lines.select("*", F.inline(F.when(below, F.concat(own, above)).otherwise(own)))
    account = Window.partitionBy(*keys, "GRUPO_DFP_TRATADO", "_to")
    return sent.withColumn("_sum", F.sum("_below").over(account).cast(DECIMAL)).filter(F.col("_below").isNull()).drop("_to", "_below")


def is_off(amount: Column, tolerance: float = 1.0) -> Column:
    """Whether an amount of an account with ``IS_LEAF`` and ``_sum`` is to be replaced by that sum: a parent's that is NULL or differs."""
    total = F.col("_sum")
    return F.coalesce(~F.col("IS_LEAF") & total.isNotNull() & (amount.isNull() | (F.abs(amount - total) > tolerance)), F.lit(False))


def with_rebuilt_amounts(lines: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Replace amounts of non-leaf lines that are NULL or off their ``_sum``, and flag them in ``FLAG_RECONSTRUCAO``."""
    amount, total = F.col("VL_CONTA_TRATADO"), F.col("_sum")
    change = is_off(amount, tolerance)
    return lines.withColumns({"VL_CONTA_TRATADO": F.when(change, total).otherwise(amount).cast(DECIMAL), "FLAG_RECONSTRUCAO": change})


def _direct_leaf_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    # Sum of the amounts of leaf lines exactly one segment below each code.
    leaves = lines.filter(F.col("IS_LEAF")).withColumn("_parent", parent_code(F.col("CD_CONTA")))
    return (
        leaves.filter(F.col("_parent").isNotNull())
        .groupBy(*keys, F.col("_parent").alias("CD_CONTA"))
        .agg(F.sum(F.coalesce(F.col("VL_CONTA_TRATADO"), F.lit(0))).cast(DECIMAL).alias("_sum"))
    )


def rebuild_parents(lines: DataFrame, keys=FILING_KEY, tolerance: float = 1.0, mode: str = "default") -> DataFrame:
    """Replace parent amounts that disagree with their leaves; set ``FLAG_RECONSTRUCAO``.

    ``default``: per filing, a non-leaf line whose amount is NULL or differs by
    more than ``tolerance`` from the sum of all its leaf descendants takes
    that sum.  ``compat``: the older per-code rule over reported amounts, where
    a parent is the sum of its direct leaf children and a code found off in
    any filing is replaced, and flagged, in every filing (NULL where it has
    no leaf children).
    """
    keys = list(keys)
    amount = F.col("VL_CONTA_TRATADO")
    if mode == "default":
        sums = leaf_descendant_sums(lines.filter(F.col("IS_LEAF")), keys)
        out = with_rebuilt_amounts(lines.join(sums, [*keys, "CD_CONTA"], "left"), tolerance)
    elif mode == "compat":
        sums = _direct_leaf_sums(lines, keys)
        joined = lines.join(sums, [*keys, "CD_CONTA"], "left")
        off = (
            joined.filter(F.col("_sum").isNotNull() & (F.abs(amount - F.col("_sum")) > tolerance))
            .select("CD_CONTA")
            .distinct()
            .withColumn("_off", F.lit(True))
        )
        flagged = joined.join(off, "CD_CONTA", "left")
        change = F.coalesce(F.col("_off"), F.lit(False))
        out = flagged.withColumns(
            {"VL_CONTA_TRATADO": F.when(change, F.col("_sum")).otherwise(amount).cast(DECIMAL),
             "FLAG_RECONSTRUCAO": change}
        )
    else:
        raise ValueError(f"unknown rebuild mode: {mode!r}")
    cols = [c for c in lines.columns if c != "FLAG_RECONSTRUCAO"]
    return out.select(*cols, "FLAG_RECONSTRUCAO")
