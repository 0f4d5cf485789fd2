"""Curated tables after new annual archives arrive, on a made-up archive whose members lack the feed in their name."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from ledgerspark.plans.ingest import IngestLayout
from ledgerspark.plans.pipeline import LayerLayout, refresh_curated, run_curation
from ledgerspark.schemas import RAW_STATEMENT_COLUMNS
from ledgerspark.sources.tables import read_table

from .builders import company, line, lines_df, registry_df, registry_row

LANDING = "archive_id bigint, lote string, file_name string, published_at timestamp, content binary"
LEDGER = (
    "log_id bigint, data_execucao timestamp, nivel_log string, ano_referencia int, arquivo_origem string, "
    "tabela_destino string, mensagem string, schema_drift_detectado boolean"
)
FILED = RAW_STATEMENT_COLUMNS[:-3]


def _archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for table, code in (("BPA", "1"), ("BPP", "2")):
            row = dict(zip(RAW_STATEMENT_COLUMNS, line(table=table, code=code, date="2019-12-31"), strict=True))
            text = "\r\n".join([";".join(FILED), ";".join(row[c] or "" for c in FILED), ""])
            z.writestr(f"cia_aberta_{table}_con_2019.csv", text.encode("cp1252"))
    return buffer.getvalue()


def test_new_archives_reach_the_curated_tables_once(spark, scratch):
    lines_df(spark, [line(code="1"), line(table="BPP", code="2"), line(cnpj=company(2))]).write.parquet(f"{scratch}/lines")
    registry_df(spark, [registry_row()]).write.parquet(f"{scratch}/registry")
    archives = spark.createDataFrame([(1, "anual_1", "dfp_cia_aberta_2019.zip", dt.datetime(2025, 2, 1), _archive())], LANDING)
    landing, layout = IngestLayout(f"{scratch}/landing"), LayerLayout(f"{scratch}/layer")

    def refresh() -> tuple[int, int]:
        counts = refresh_curated(spark, archives, spark.createDataFrame([], LEDGER), f"{scratch}/lines", f"{scratch}/registry", landing, layout)
        return next((r.linhas_antes, r.linhas_depois) for r in counts.collect() if r.tabela == "n1_bp")

    assert refresh() == (2, 4)
    first = sorted(map(str, read_table(spark, layout.path("n1_bp")).collect()))
    assert refresh() == (4, 4)
    assert sorted(map(str, read_table(spark, layout.path("n1_bp")).collect())) == first


def test_only_the_given_filings_are_worked_out_again(spark, scratch):
    old, layout = [line(code="1"), line(cnpj=company(2), code="1")], LayerLayout(f"{scratch}/layer")
    lines_df(spark, old).write.parquet(f"{scratch}/lines")
    registry_df(spark, [registry_row(), registry_row(cnpj=company(2))]).write.parquet(f"{scratch}/registry")
    landed = lines_df(spark, [line(code="1", version="2"), line(code="1.01", version="2"), line(cnpj=company(2), code="1.01")])

    def rows(filings=None, more=None) -> list[tuple]:
        run_curation(spark, f"{scratch}/lines", f"{scratch}/registry", layout, more, filings)
        return sorted((r.CNPJ_CIA, r.VERSAO, r.CD_CONTA, r.IS_LEAF) for r in read_table(spark, layout.path("n1_bp")).collect())

    assert rows() == sorted([(company(1), "1", "1", True), (company(2), "1", "1", True)])
    first = spark.createDataFrame([(company(1), old[0][1])], "CNPJ_CIA string, DT_REFER string")
    assert rows(first, landed) == sorted([(company(1), "2", "1", False), (company(1), "2", "1.01", True), (company(2), "1", "1", True)])
