"""The layered curation run and the quality scorecard.

The run is checked against the lazy queries it materialises; the scorecard
is recomputed gate by gate in plain Python from the DuckDB reference SQL of
the audits it summarises, so the two sides share no code.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs, presets
from ledgerspark.oracles import oracle_queries
from ledgerspark.plans.pipeline import LayerLayout, consolidate_step, run_curation
from ledgerspark.sources.tables import MissingTableError, read_table, replace_table

from .compare import diff, rows_of_duck, rows_of_spark

TABLES = ["filing_lines", "company_registry", "landing_archives", "load_log"]

WRITTEN = {
    presets.ELIGIBLE_TABLE: "select_eligible_companies",
    presets.CONSOLIDATED_TABLE: "consolidate_statements",
    "n1_bp": "curate_balance_sheet",
    "n1_dre": "curate_income_statement",
    "n1_dfc": "curate_cash_flow",
}


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _run(spark, small, root):
    layout = LayerLayout(root)
    report = run_curation(spark, f"{small}/filing_lines.parquet", f"{small}/company_registry.parquet", layout)
    return layout, {r["tabela"]: r["linhas"] for r in report.collect()}


def test_curation_run_writes_the_queries_tables_and_reruns_identically(spark, small, scratch):
    layout, counts = _run(spark, small, f"{scratch}/layer")
    assert list(counts) == list(WRITTEN)
    first = {}
    for table, query in WRITTEN.items():
        expected = getattr(jobs, query)(spark, small)
        written = read_table(spark, layout.path(table)).select(*expected.columns)
        rows = rows_of_spark(written)
        assert counts[table] == len(rows), table
        assert not diff(rows, rows_of_spark(expected)), table
        first[table] = rows
    _, again = _run(spark, small, f"{scratch}/layer")
    assert again == counts
    for table in WRITTEN:
        cols = getattr(jobs, WRITTEN[table])(spark, small).columns
        assert not diff(rows_of_spark(read_table(spark, layout.path(table)).select(*cols)), first[table]), table


def test_step_with_missing_input_fails_naming_it(spark, small, scratch):
    with pytest.raises(MissingTableError, match=presets.ELIGIBLE_TABLE):
        consolidate_step(spark, f"{small}/filing_lines.parquet", LayerLayout(f"{scratch}/empty"))


def test_a_write_that_stops_leaves_the_table_as_it_was(spark, scratch):
    path = f"{scratch}/table"
    failing = spark.range(100).repartition(4).selectExpr("if(id = 77, raise_error('stopped'), id) as id")
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            replace_table(failing, path)
        with pytest.raises(MissingTableError):
            read_table(spark, path)
    replace_table(spark.range(5), path)
    before = read_table(spark, path)
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing, path)
    assert read_table(spark, path).count() == 5
    replace_table(spark.range(7).withColumn("part", F.col("id") % 2), path, partition_by=("part",))
    assert read_table(spark, path).count() == 7 and before.count() == 5


def _duck_rows(con, name):
    cols, rows = rows_of_duck(con, oracle_queries()[name])
    return [dict(zip(cols, r)) for r in rows]


def _expected_scorecard(con) -> dict[tuple[str, str], bool]:
    """The twenty gates, derived from the audits' reference results."""
    curated = {"n1_bp": "curate_balance_sheet", "n1_dre": "curate_income_statement", "n1_dfc": "curate_cash_flow"}
    failing = {"n1_bp": "DESEQUILIBRADO", "n1_dre": "INCONSISTENTE", "n1_dfc": "INCONSISTENTE"}
    statuses = _duck_rows(con, "status_distribution")
    duplicates = _duck_rows(con, "duplicate_keys")
    equation = {
        "n1_bp": not any(r["status"] == "DESBALANCEADO" for r in _duck_rows(con, "root_balance_audit")),
        "n1_dre": not any(r["status"] == "DESBALANCEADO" and not r["FLAG_RECONSTRUCAO"]
                          for r in _duck_rows(con, "parent_child_audit")),
        "n1_dfc": not any(r["status"] == "DIVERGE" for r in _duck_rows(con, "cashflow_identity_audit")),
    }
    out = {}
    for table, query in curated.items():
        rows = _duck_rows(con, query)
        out[(table, "volume")] = len(rows) > 0 and all(r["VL_CONTA_TRATADO"] is not None for r in rows)
        out[(table, "equacao")] = equation[table]
        bad = sum(r["pct_linhas"][1] if isinstance(r["pct_linhas"], tuple) else r["pct_linhas"]
                  for r in statuses if r["tabela"] == table and r["STATUS_MATH"] == failing[table])
        out[(table, "status")] = bad <= 5
        out[(table, "reconstrucao")] = sum(bool(r["FLAG_RECONSTRUCAO"]) for r in rows) < len(rows)
        out[(table, "arvore")] = any(r["IS_LEAF"] for r in rows) and any(r["IS_LEAF"] is False for r in rows)
        out[(table, "duplicatas")] = not any(r["tabela"] == table for r in duplicates)
    parity = {r["categoria"]: r["pares"] for r in _duck_rows(con, "coverage_parity")}
    out[("n1_dre", "cobertura")] = parity.get("so_bp", 0) == 0 and parity.get("so_dre", 0) == 0
    out[("n1_dfc", "caixa")] = not any(r["status"] == "ERRO_RECONSTRUCAO" for r in _duck_rows(con, "reconcile_cash"))
    return out
