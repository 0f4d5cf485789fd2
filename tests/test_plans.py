"""Plan checks: statement work stays in the JVM, joins are equi-joins, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from ledgerspark import jobs
from ledgerspark.operators.landing import member_headers
from ledgerspark.plans.ingest import table_columns
from ledgerspark.sources.archives import PARSED_SCHEMA

from .compare import diff, rows_of_spark

STATEMENT_JOBS = [
    "consolidate_statements", "curate_balance_sheet", "curate_income_statement", "curate_cash_flow",
    "parent_child_audit", "reconcile_cash", "level_labels", "rebuild_parents_compat", "quality_scorecard",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STATEMENT_JOBS)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.unbalanced_latest_balance_sheets(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ORDEM_EXERC," in text
    assert "DENOM_CIA" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.fixture()
def planned_for_large_tables(spark):
    """Plans as they are when no side of a join is small enough to be sent to all tasks."""
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in large}
    for k, v in large.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("table", ["bp", "dre", "dfc", "consolidated"])
def test_full_lines_are_shuffled_once(spark, data_dir, planned_for_large_tables, table):
    plan = _formatted(spark, getattr(jobs.Silver(spark, f"{data_dir}/sf0.001"), table))
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.M)
    assert sum("DENOM_CIA" in columns for columns in moved) == 1


@pytest.mark.parametrize("table", ["bp", "dre", "dfc"])
def test_a_curated_statement_reads_the_lines_twice(spark, data_dir, planned_for_large_tables, table):
    plan = _formatted(spark, getattr(jobs.Silver(spark, f"{data_dir}/sf0.001"), table))
    scans = [columns for columns in re.findall(r"ReadSchema: (.*)", plan) if "CD_CONTA" in columns]
    assert len(scans) == 2


def test_statements_share_the_account_step(spark, data_dir, planned_for_large_tables):
    plan = _formatted(spark, jobs.status_distribution(spark, f"{data_dir}/sf0.001"))
    scans = [columns for columns in re.findall(r"ReadSchema: (.*)", plan) if "CD_CONTA" in columns]
    assert len(scans) == 1  # all statements are worked out together


#: Readings of the raw lines that are left in the plan of a job's result; none where the job has written the lines it needs.
READINGS = {
    "yearly_validation_rates": 1,
    "table_profile": 1,
    "verdict_summary": 0,
    "flag_distribution": 1,
    "sector_benchmarks": 1,
    "quality_scorecard": 0,
    "approved_tables": 0,
    "held_for_sale_cash": 0,
    "restated_comparatives": 0,
    "curated_table_drift": 2,
    "leaf_distribution": 1,
    "rebuild_parents_compat": 0,
    "reconcile_cash": 0,
    "trailing_year_results": 1,
}


@pytest.mark.parametrize("name", READINGS)
def test_readers_of_several_statements_read_the_lines_once(spark, data_dir, planned_for_large_tables, name):
    plan = _formatted(spark, getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"^Location: .*/filing_lines\.parquet", plan, re.M)) == READINGS[name]


def test_lines_stay_in_all_parts_that_the_session_shuffles_into(spark, data_dir):
    lines = jobs.Silver(spark, f"{data_dir}/sf0.001").lines_with()
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_readers_without_the_sector_join_no_companies_to_the_worked_out_lines(spark, data_dir, planned_for_large_tables):
    plan = _formatted(spark, jobs.leaf_distribution(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"^Location: .*/company_registry\.parquet", plan, re.M)) == 1  # the choice of the companies


def test_gates_of_all_tables_share_their_readings(spark, data_dir, planned_for_large_tables):
    plan = _formatted(spark, jobs.quality_scorecard(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"^Location: .*/ledgerspark-curated-", plan, re.M)) <= 11


def test_columns_are_named_for_headers_alone(spark):
    records = [("a/cad_cia_aberta.csv", "cad_cia_aberta.csv", "cad_cia_aberta.csv", "LIDO", n, 2, 2, ["A", "b"]) for n in range(2)]
    columns = table_columns(member_headers(spark.createDataFrame(records, PARSED_SCHEMA)))
    conditions = re.findall(r"^Condition : (.*)", _formatted(spark, columns), re.M)
    assert conditions and not any("transform(" in c for c in conditions)
    assert sorted(r["c"] for r in columns.collect()) == ["A", "b"]


def test_filters_do_not_repeat_the_work_on_a_line(spark, data_dir, planned_for_large_tables):
    plan = _formatted(spark, jobs.Silver(spark, f"{data_dir}/sf0.001").lines_of("DRE"))
    conditions = re.findall(r"^Condition : (.*)", plan, re.M)
    assert conditions and not any(word in c for c in conditions for word in ("regexp", "try_cast(trim(VL_CONTA", "upper("))


def test_drilldown_reads_one_company(spark, data_dir):
    plan = _formatted(spark, jobs.filing_drilldown(spark, f"{data_dir}/sf0.001"))
    scans = [p for p in re.findall(r"PushedFilters: \[(.*)\]\nReadSchema: (.*)", plan) if "CD_CONTA" in p[1]]
    assert scans and all(f"EqualTo(CNPJ_CIA,{jobs.DRILLDOWN_COMPANY})" in filters for filters, _ in scans)


def test_results_do_not_depend_on_partitioning(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    for name in ("filing_lines", "company_registry"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(7).write.parquet(f"{scratch}/{name}.parquet")
    for job in ("consolidate_statements", "curate_balance_sheet", "reconcile_cash"):
        a = rows_of_spark(getattr(jobs, job)(spark, base))
        b = rows_of_spark(getattr(jobs, job)(spark, scratch))
        assert not diff(a, b), job
