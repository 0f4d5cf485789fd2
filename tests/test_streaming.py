"""Streaming loads: any batch boundaries, restarts and retried batches give the same table."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from ledgerspark.operators import normalize
from ledgerspark.plans.ingest import IngestLayout
from ledgerspark.schemas import RAW_STATEMENT_COLUMNS
from ledgerspark.streaming.landing import landing_stream, loaded_files
from ledgerspark.streaming.upsert import merge_batch, read_latest, upsert_stream

from .builders import company, line, lines_df
from .compare import diff, rows_of_spark
from .test_ingest import GOOD_2020, GOOD_2021, LANDING_SCHEMA, NO_CSV

COLUMNS = [*RAW_STATEMENT_COLUMNS, "_origem_tabela"]


def _batches():
    # Versions arrive out of order; one key sees 2 then 10 then 9; repeats accumulate.
    a, b = company(1), company(2)
    return [
        [line(cnpj=a, version="2", code="1"), line(cnpj=a, version="2", code="1.01"), line(cnpj=b, code="1", table="BPP")],
        [line(cnpj=a, version="10", code="1", amount="7"), line(cnpj=b, code="1", table="BPP")],
        [line(cnpj=a, version="9", code="1"), line(cnpj=a, version="10", code="1.02"), line(cnpj=b, code="2", period="PENÚLTIMO")],
        [line(cnpj=b, version="3", code="3.01", table="DRE"), line(cnpj=a, version="10", code="1", amount="7")],
    ]


def _expected(spark, batches):
    everything = lines_df(spark, [r for batch in batches for r in batch])
    return normalize.latest_version(normalize.current_period_lines(everything)).select(*COLUMNS)


def test_upsert_equals_latest_version_across_restarts(spark, scratch):
    batches = _batches()
    src = f"{scratch}/lines"
    for i, batch in enumerate(batches[:2]):
        lines_df(spark, batch).coalesce(1).write.mode("append").parquet(src)
    q = upsert_stream(spark, src, f"{scratch}/target", f"{scratch}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    for batch in batches[2:]:
        lines_df(spark, batch).coalesce(1).write.mode("append").parquet(src)
    q = upsert_stream(spark, src, f"{scratch}/target", f"{scratch}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = read_latest(spark, f"{scratch}/target", COLUMNS)
    assert not diff(rows_of_spark(got), rows_of_spark(_expected(spark, batches)))


def _files(target):
    return {path: path.stat().st_mtime_ns for path in Path(target).rglob("*.parquet")}


def test_retried_batch_is_idempotent_and_leaves_other_batches_alone(spark, scratch):
    batches = _batches()
    target = f"{scratch}/target"
    for i, batch in enumerate(batches[:-1]):
        merge_batch(lines_df(spark, batch), i, target)
    before = _files(target)
    last = len(batches) - 1
    # An attempt that stopped half-way: it wrote only some of the batch's lines.
    merge_batch(lines_df(spark, batches[-1][:1]), last, target)
    for _ in range(2):
        merge_batch(lines_df(spark, batches[-1]), last, target)
        got = read_latest(spark, target, COLUMNS)
        assert not diff(rows_of_spark(got), rows_of_spark(_expected(spark, batches)))
    assert before.items() <= _files(target).items()


def test_landing_stream_loads_each_path_once(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    src = f"{scratch}/landing"
    first = [(1, "lote_1", "itr_cia_aberta_2020.zip", t, GOOD_2020), (2, "lote_1", "itr_cia_aberta_2022.zip", t, NO_CSV)]
    second = [(3, "lote_2", "itr_cia_aberta_2020.zip", t, GOOD_2020), (4, "lote_1", "itr_cia_aberta_2020.zip", t, GOOD_2020),
              (5, "lote_1", "fre_cia_aberta_2021.zip", t, GOOD_2021)]
    layout = IngestLayout(f"{scratch}/bronze")
    spark.createDataFrame(first, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    landing_stream(spark, src, layout, f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame(second, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    landing_stream(spark, src, layout, f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in loaded_files(spark, layout).collect())
    assert got == [
        # members not named for the feed get its prefix
        ("lote_1/fre_cia_aberta_2021.zip", "fre_cia_aberta_itr_cia_aberta", 1, 0),
        ("lote_1/fre_cia_aberta_2021.zip", "fre_cia_aberta_itr_cia_aberta_bpa_con", 1, 0),
        ("lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta", 3, 1),
        ("lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta_bpa_con", 1, 0),
        ("lote_2/itr_cia_aberta_2020.zip", "itr_cia_aberta", 3, 1),
        ("lote_2/itr_cia_aberta_2020.zip", "itr_cia_aberta_bpa_con", 1, 0),
    ]
    raw = spark.read.parquet(layout.raw("itr_cia_aberta"))
    assert raw.count() == 6
