"""Registry history and changes of auditor, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerspark.operators.history import auditor_changes, company_history

DAYS = {n: dt.datetime(2020, n, 1) for n in range(1, 7)}
ENTRY = "published_at timestamp_ntz, CNPJ_CIA string, DT_REG string, DENOM_SOCIAL string, SIT string, TP_MERC string, SIT_EMISSOR string, SETOR_ATIV string, CONTROLE_ACIONARIO string"


def _entry(month, company, name="X", status="ATIVO", registered="2000-01-01", sector=None):
    return (DAYS[month], company, registered, name, status, "BOLSA", "FASE OPERACIONAL", sector, None)


def _history(spark, entries, months):
    found = company_history(spark.createDataFrame(entries, ENTRY), spark.createDataFrame([(DAYS[m],) for m in months], "published_at timestamp_ntz"))
    month = lambda day: day and day.month
    return sorted((r.CNPJ_CIA, month(r.valido_de), month(r.valido_ate), r.DENOM_SOCIAL, r.elegivel) for r in found.collect())


def test_periods_end_with_a_change_an_absence_or_an_empty_snapshot(spark):
    entries = [
        *[_entry(m, "same") for m in (1, 2, 3, 5, 6)],
        _entry(1, "renamed", "A"), _entry(2, "renamed", "B"), _entry(3, "renamed", "A"),
        _entry(2, "cancelled", status="CANCELADA"), _entry(2, None),
    ]
    expected = [
        ("cancelled", 2, 3, "X", False),
        ("renamed", 1, 2, "A", True), ("renamed", 2, 3, "B", True), ("renamed", 3, 4, "A", True),
        ("same", 1, 4, "X", True), ("same", 5, None, "X", True),
    ]
    assert _history(spark, entries, range(1, 7)) == expected
    assert _history(spark, entries * 2, [*range(1, 7), 1, 3]) == expected


def test_latest_registration_counts_and_null_is_lowest(spark):
    entries = [
        _entry(1, "a", "old", registered="2001-01-01"), _entry(1, "a", "new", registered="2002-01-01"), _entry(1, "a", "zzz", registered=None),
        _entry(1, "b", None), _entry(1, "b", "named"),
    ]
    assert _history(spark, entries, [1]) == [("a", 1, None, "new", True), ("b", 1, None, "named", True)]


def test_auditors_change_as_a_set_of_the_latest_version(spark):
    rows = [
        ("a", "2018", "1", "p"), ("a", "2019", "1", "p"), ("a", "2019", "1", "p"),
        ("a", "2020", "9", "p"), ("a", "2020", "10", "r"), ("a", "2020", "10", "q"), ("a", "2020", "x", "s"),
        ("a", "2021", "1", None), ("a", "2022", "1", "q"), ("a", "2022", "1", "r"), ("a", "2023", "1", "p"),
        ("b", "2019", "1", "p"), (None, "2020", "1", "q"), ("b", None, "1", "q"),
    ]
    schema = "CNPJ_CIA string, DT_REFER string, VERSAO string, auditor string"
    expected = [("a", "2020", ["p"], ["q", "r"], "2018"), ("a", "2023", ["q", "r"], ["p"], "2020")]
    for given in (rows, rows * 2):
        assert sorted(tuple(r) for r in auditor_changes(spark.createDataFrame(given, schema)).collect()) == expected
    assert auditor_changes(spark.createDataFrame([], schema)).isEmpty()
