"""Published tables hold what their manifest counts, on rows made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerspark.plans.publish import MANIFEST, publish_tables, read_published
from ledgerspark.sources.tables import MissingTableError

from .compare import diff, rows_of_spark

LINES = "CNPJ_CIA string, DT_REFER_ANO int, VL_CONTA_TRATADO decimal(28,10)"


def _lines(spark, *rows):
    return spark.createDataFrame([(c, y, None if v is None else Decimal(v)) for c, y, v in rows], LINES)


def _approvals(spark, **passed):
    return spark.createDataFrame(list(passed.items()), "tabela string, aprovado boolean")


def test_only_approved_tables_are_published_and_a_second_run_replaces_the_first(spark, scratch):
    tables = {
        "n1_bp": _lines(spark, ("a", 2020, 1), ("a", 2020, 1), ("b", 2020, None), ("a", None, None)),
        "n1_dre": _lines(spark, ("a", 2021, 5)),
    }
    path = f"{scratch}/published"
    expected = [("n1_bp", 2020, 3, 2, 2, True), ("n1_bp", None, 1, 1, None, True), ("n1_dre", 2021, 1, 1, 5, False)]
    for _ in range(2):
        manifest = publish_tables(spark, tables, _approvals(spark, n1_bp=True, n1_dre=False), path)
        assert sorted(map(tuple, manifest.collect()), key=str) == sorted(expected, key=str)
        published = read_published(spark, path, "n1_bp")
        assert published.columns == tables["n1_bp"].columns
        assert not diff(rows_of_spark(published), rows_of_spark(tables["n1_bp"]))
        with pytest.raises(MissingTableError):
            read_published(spark, path, "n1_dre")
    publish_tables(spark, tables, _approvals(spark, n1_bp=False, n1_dre=True), path)
    assert read_published(spark, path, "n1_dre").count() == 1
    with pytest.raises(MissingTableError):
        read_published(spark, path, "n1_bp")


def test_a_publication_that_stops_early_leaves_the_last_one(spark, scratch):
    path = f"{scratch}/published"
    good = {"n1_bp": _lines(spark, ("a", 2020, 1))}
    publish_tables(spark, good, _approvals(spark, n1_bp=True), path)
    broken = {"n1_bp": good["n1_bp"].selectExpr("CNPJ_CIA", "DT_REFER_ANO", "cast(raise_error('stopped') as decimal(28,10)) AS VL_CONTA_TRATADO")}
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, broken, _approvals(spark, n1_bp=True), path)
    assert read_published(spark, path, "n1_bp").count() == read_published(spark, path, MANIFEST).count() == 1


def test_tables_that_are_not_approved_are_only_counted(spark, scratch):
    rows = _lines(spark, ("a", 2020, 1), ("a", 2020, 2))
    unread = {"n1_bp": rows.selectExpr("CNPJ_CIA", "DT_REFER_ANO", "cast(raise_error('read') as decimal(28,10)) AS VL_CONTA_TRATADO")}
    manifest = publish_tables(spark, unread, _approvals(spark, n1_bp=False), f"{scratch}/published", {"n1_bp": rows})
    assert [tuple(r) for r in manifest.collect()] == [("n1_bp", 2020, 2, 1, 3, False)]
