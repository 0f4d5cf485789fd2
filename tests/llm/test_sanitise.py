"""Personal data spans against the patterns applied in plain Python. All values are made up for the tests."""

from __future__ import annotations

import re

import pytest

from ledgerspark.llm.sanitise import find_personal_data, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "mail a.b@mail.example.com now, 🙂 c%d@x.y%e@f.g and a@b", "é 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 001.02.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111111111111111", "+1 (499) 555-6503 +49 30 1234567 . +1 2", "x@y.z" * 600,
    "1.1.1.1 " * 1500, "+12345678901 4111 1111 1111 1111@a.b", "9" * 2000, "a@b" + ".c" * 1000, "1-" * 1000, None, "", "plain",
]


def expected(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or "", re.ASCII):
            digits = [int(c) for c in m[0] if c.isdecimal()]
            luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
            good = {
                "email": True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn,
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]
            if good is True or good():
                spans.append((kind, m.start(), m.end()))
    return spans


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(TEXTS)], "doc_id long, text string, value string, key string").repartition(4)


def test_values_match_brute_force(docs):
    found = {r.id: [tuple(s) for s in r.spans if s.kind != "term"] for r in find_personal_data(docs).collect()}
    for k, text in enumerate(TEXTS):
        assert found[k] == expected(text), k


def test_long_runs_stay_linear(spark):
    texts = ["9" * 300000 + " a@b.cd", "a@b" + ".c" * 100000, "1-" * 100000 + " a@b.cd", "x" * 300000 + " a@b.cd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {k: [("email", t.index("a@b"), len(t))] for k, t in enumerate(texts)}


def test_masked_texts(docs):
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[2] == "<CARD> and 4111-1111-1111-1112 and <CARD>"
    assert masked[10] is None and masked[11] == "" and masked[12] == "plain"
    assert not any(expected(t) for t in masked.values())
    assert mask_personal_data(docs).columns == docs.columns


def test_terms_that_give_a_value_away(spark):
    """A nickname that stands only beside one address discloses it; a word used everywhere does not."""
    rows = [(k, f"{'abcdefgh'[k]} entry {'qrstuvwx'[k] * 5} by zorblatt at z@made.example often seen") for k in range(5)]
    rows += [(k, f"other entry number{k} often seen by nobody at all") for k in range(5, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[0] == "a entry qqqqq by <TERM> at <EMAIL> often seen" and masked[39] == rows[39][1]


def test_copies_of_a_text_change_no_term(spark):
    """One text of five repeated a hundred times leaves the name beside the address as telling as before."""
    rows = [f"{'abcdefgh'[k]} entry {'qrstuvwx'[k] * 5} by zorblatt at z@made.example often seen" for k in range(5)]
    rows += [f"other entry number{k} often seen by nobody at all" for k in range(200)] + rows[:1] * 100
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[1] == "b entry rrrrr by <TERM> at <EMAIL> often seen"
    assert masked[0] == masked[len(rows) - 1] == "a entry qqqqq by <TERM> at <EMAIL> often seen"


def test_short_name_far_from_a_rare_value(spark):
    """Two made-up letters that begin with a name and end with an address; the text between them is long."""
    words = [f"word{k}" for k in range(50)]
    rows = [" ".join(words[k % 7 :: 1 + k % 5]) + f" own{k}" for k in range(200)]
    rows[0], rows[1] = f"Kim {rows[0]} k@made.example", f"For Kim, {rows[1]} k@made.example"
    rows[2] += " x@made.example once"
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[0] == rows[0].replace("Kim", "<TERM>").replace("k@made.example", "<EMAIL>")
    assert masked[1] == rows[1].replace("Kim", "<TERM>").replace("k@made.example", "<EMAIL>")
    assert masked[2] == rows[2].replace("x@made.example", "<EMAIL>") and masked[3] == rows[3]


def test_repeated_rows_and_no_documents(odd_docs, no_docs):
    assert mask_personal_data(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).count() == 0 and mask_personal_data(no_docs).count() == 0
