"""Deleted lines against a search for every repeated run in plain Python."""

from __future__ import annotations

import random

from ledgerspark.llm.repeated_lines import drop_repeated_lines


def brute_force(docs: dict[int, str | None], least: int) -> dict[int, str | None]:
    lines = [(d, k, x.strip(" \t\r")) for d, t in sorted(docs.items()) for k, x in enumerate((t or "").split("\n")) if x.strip(" \t\r")]
    gone = set()
    for b in range(len(lines)):
        for a in range(b):
            n = 0
            while b + n < len(lines) and lines[a + n][2] == lines[b + n][2] and lines[a + n][0] == lines[a][0] and lines[b + n][0] == lines[b][0]:
                n += 1
            if sum(len(x[2].split(" ")) for x in lines[b : b + n]) >= least:
                gone |= {(d, k) for d, k, _ in lines[b : b + n]}
    return {d: t and "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in gone) for d, t in docs.items()}


def test_runs_match_brute_force(spark):
    rng = random.Random(4)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(12)]
    docs = {k: "\n".join(rng.choices([*pool, "", " "], k=rng.randint(1, 14))) for k in range(25)}
    docs |= {30: "\n".join(pool), 31: "new\n" + "\n".join(pool[2:9]) + "\nend", 32: None, 33: "", 34: "a b c d e f g h i j", 35: " a b c d e f g h i j"}
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs.items()], "doc_id long, text string, line int").repartition(4)
    for least in (4, 10):
        found = drop_repeated_lines(frame, least_words=least)
        assert {r.doc_id: r.text for r in found.collect()} == brute_force(docs, least)


def test_words_are_what_white_space_separates(spark):
    """Padding adds no words; tabs and no-break spaces separate them."""
    padded, tabs, fixed = "name" + " " * 60 + "amount", "\t".join("abcdefghij" * 6), "\u00a0".join("klmnopqrst" * 6)
    docs = spark.createDataFrame([(k, f"{padded}\nown {k}\n{tabs}\nmore {k}\n{fixed}") for k in range(2)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {0: f"{padded}\nown 0\n{tabs}\nmore 0\n{fixed}", 1: f"{padded}\nown 1\nmore 1"}


def test_odd_documents(odd_docs, no_docs):
    found = drop_repeated_lines(odd_docs)
    assert found.count() == odd_docs.count() and found.columns == [*odd_docs.columns, "removed_lines"]
    assert drop_repeated_lines(no_docs).count() == 0


def test_count_of_an_earlier_run_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a\nb", 5), (2, None, 5)], "doc_id long, text string, removed_lines int")
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns and [r.removed_lines for r in found.collect()] == [0, 0]
