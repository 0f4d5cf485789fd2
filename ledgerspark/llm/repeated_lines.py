"""Deletion of repeated runs of lines by distributed prefix doubling.

The lines of all documents, as ids, form one long sequence. Suffixes with an
equal beginning of 2^k lines are an interval of its suffix array, and each
interval is named by the earliest suffix in it. Two neighbouring intervals of
length 2^k name an interval of length 2^(k+1), so a few rounds of joins name
runs of any length that matters. A run that occurs earlier is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.sources.tables import materialise

#: Words that a repeated run must have to be deleted.
LEAST_WORDS = 50
#: A run of characters other than white space of any script.
WORD = r"(?U)\S++"


PLACE = ["id", "key", "at"]


def _lines(docs: DataFrame, text: str, id_column: str) -> DataFrame:
    """Non-blank lines: number ``at`` among them, number ``line`` in the text, content hash and words."""
    words = lambda x: F.regexp_count(x, F.lit(WORD)).alias("words")
    lines = F.transform(F.split(F.col(text), "\n"), lambda x, k: F.struct(k.alias("line"), F.btrim(x, F.lit(" \t\r")).alias("value"), words(x)))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), F.posexplode(F.filter(lines, lambda x: x["words"] > 0)).alias("at", "x"))
    return rows.select(*PLACE, "x.line", F.unhex(F.md5("x.value")).alias("content"), "x.words")


def _named(rows: DataFrame, by: list[str], *columns: str) -> DataFrame:
    """The rows whose ``by`` values occur again, with the earliest place that has them as ``name``."""
    groups = rows.groupBy(*by).agg(F.min(F.struct(*PLACE)).alias("name"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(groups.drop("n"), by).select(*PLACE, *columns, "name")


def _doubled(rows: DataFrame, lines: int) -> DataFrame:
    """Repeated runs of twice as many ``lines``, from those that follow each other."""
    after = rows.select("id", "key", (F.col("at") - lines).alias("at"), F.col("name").alias("next"))
    both = rows.withColumnRenamed("name", "first").join(after, PLACE)
    return _named(both, ["first", "next"])


def _shortest_runs(repeated: DataFrame, least_words: int) -> DataFrame:
    """For every repeated line the shortest run from it, and up to it, that has enough words.

    Every longer repeated run is covered by such runs inside it. A line has a
    word at least, which bounds the lines to look at.
    """
    document = Window.partitionBy("id", "key").orderBy("at")
    fields = F.struct("at", "words")

    def length(lines: Column) -> Column:
        grown = F.aggregate(
            lines,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("total")),
            lambda acc, x: F.when(acc["total"] >= least_words, acc).otherwise(F.struct((acc["n"] + 1).alias("n"), (acc["total"] + x["words"]).alias("total"))),
        )
        return F.when(grown["total"] >= least_words, grown["n"])

    ahead = F.collect_list(fields).over(document.rowsBetween(0, least_words - 1))
    behind = F.reverse(F.collect_list(fields).over(document.rowsBetween(1 - least_words, 0)))
    rows = repeated.select(*PLACE, ahead.alias("ahead"), behind.alias("behind"))
    rows = rows.select(*PLACE, length(F.col("ahead")).alias("down"), length(F.col("behind")).alias("up"), "ahead", "behind")
    unbroken = lambda lines, n: F.abs(lines[n - 1]["at"] - F.col("at")) == n - 1
    down = rows.where("down is not null").where(unbroken(F.col("ahead"), F.col("down"))).select(*PLACE, F.col("down").alias("lines"))
    up = rows.where("up is not null").where(unbroken(F.col("behind"), F.col("up")))
    return down.union(up.select("id", "key", (F.col("at") - F.col("up") + 1).alias("at"), "up")).distinct()


def later_copies(docs: DataFrame, text: str = "text", id_column: str = "doc_id", least_words: int = 50) -> DataFrame:
    """The numbers of lines to delete, as an array ``lines`` for each document that has any.

    A line goes when it lies in a run of at least ``least_words`` words that
    also begins at an earlier place; places are ordered by document id, then
    by line.
    """
    lines = materialise(_lines(docs, text, id_column), "lines")
    repeated = materialise(_named(lines, ["content"], "line", "words").dropDuplicates(PLACE), "repeated-lines")
    runs = materialise(_shortest_runs(repeated, least_words), "runs")
    longest = runs.agg(F.max("lines")).first()[0] or 0
    size, named, levels = 1, repeated.select(*PLACE, "name"), []
    while size <= longest:
        levels.append(named.withColumn("size", F.lit(size)))
        if 2 * size <= longest:
            named = materialise(_doubled(named, size), "repeated-runs")
        size *= 2
    if not levels:
        return repeated.select("id", "key", F.array("line").alias("lines")).limit(0)
    names = levels[0]
    for level in levels[1:]:
        names = names.union(level)
    sized = runs.withColumn("size", F.expr("cast(power(2, floor(log2(lines))) as int)")).withColumn("last", F.col("at") + F.col("lines") - F.col("size"))
    sized = sized.join(names.withColumnRenamed("name", "first"), [*PLACE, "size"])
    ends = names.select("id", "key", F.col("at").alias("last"), "size", F.col("name").alias("final"))
    found = _named(sized.join(ends, ["id", "key", "last", "size"]), ["lines", "first", "final"], "lines")
    later = found.where(F.col("name") != F.struct(*PLACE)).select("id", "key", F.explode(F.sequence("at", F.col("at") + F.col("lines") - 1)).alias("at"))
    return repeated.join(later.distinct(), PLACE).groupBy("id", "key").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines of the ascending numbers ``gone``.

    These become one mark per line, so no line is searched for in the list and
    long texts take linear time.
    """
    lines = F.split(text, "\n")
    before, at = F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size(lines)))
    marks = F.flatten(F.zip_with(before, at, lambda a, b: F.array_append(F.array_repeat(F.lit(False), b - a - 1), F.lit(True))))
    return F.array_join(F.zip_with(lines, marks, lambda line, mark: F.when(~mark, line)), "\n")


def drop_repeated_lines(docs: DataFrame, text: str = "text", id_column: str = "doc_id", least_words: int = 50) -> DataFrame:
    """The documents without later copies of repeated runs of lines, and ``removed_lines``, how many went.

    All rows and other columns stay. Lines are compared without surrounding
    blanks; blank lines stay and do not break a run. Rows that repeat both id and
    text are one document. NULL and empty texts stay as they are. A column that is
    already called ``removed_lines`` is replaced.
    """
    gone = later_copies(docs, text, id_column, least_words).select(F.col("id").alias("__id"), F.col("key").alias("__key"), F.col("lines").alias("__gone"))
    joined = docs.join(gone, F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__key")), "left")
    shorter = F.when(F.col("__gone").isNull(), F.col(text)).otherwise(_without(F.col(text), F.col("__gone")))
    return joined.withColumn(text, shorter).select(*[c for c in docs.columns if c != "removed_lines"], F.coalesce(F.size("__gone"), F.lit(0)).alias("removed_lines"))
