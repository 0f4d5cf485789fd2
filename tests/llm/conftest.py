"""Small made-up documents with odd rows, and the tokenizer folder."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, value string, id long, fp string"


def _row(doc_id, text):
    return (doc_id, text, "xx", "made", len(text or ""), "clashing", 1, "name")


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts made up for the tests: NULL, empty, blank, very long, tied and repeated ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(30)]
    rows = [(k, t) for k, t in enumerate(prose)]
    rows += [(100, prose[0].upper()), (101, prose[0]), (102, prose[1] + " tail"), (103, prose[1] + " TAIL")]
    rows += [(104, None), (105, ""), (106, " \n\t"), (107, "É é"), (108, "é É"), (109, "1 2 3 " * 20000), (110, "x" * 200000)]
    rows += [(111, " ".join(rng.choices(words, k=30000))), (112, "one"), (113, "one two"), (113, "one two"), (None, "lost id")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame([_row(*r) for r in odd_texts], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
