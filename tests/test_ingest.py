"""Ingest on landing files built here: exact counts, drift, ledger and re-runs.

The archives, names and values below are made up for the tests; one archive
is deliberately truncated and another holds no CSV.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import landing as L
from ledgerspark.plans.ingest import IngestLayout, ingest_feed
from ledgerspark.sources import archives

LANDING_SCHEMA = "archive_id bigint, lote string, file_name string, published_at timestamp, content binary"
LEDGER_SCHEMA = (
    "log_id bigint, data_execucao timestamp, nivel_log string, ano_referencia int, arquivo_origem string, "
    "tabela_destino string, mensagem string, schema_drift_detectado boolean"
)


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("cp1252"))
    return buf.getvalue()


GOOD_2020 = _zip({
    "itr_cia_aberta_2020.csv": "A;B;C\r\n1;2;3\r\n4;5\r\n6;7;8;9\r\n\"x;y\";2;3\r\n",
    "itr_cia_aberta_BPA_con_2020.csv": "CNPJ;VALOR\r\n10;Ações\r\n",
    "itr_cia_aberta_BPP_con_2020.CSV": "CNPJ;VALOR\r\n1;2\r\n",
    "LEIAME.txt": "texto",
})
GOOD_2021 = _zip({
    "itr_cia_aberta_2021.csv": "A;B;C;D\r\n1;2;3;4\r\n",
    "itr_cia_aberta_BPA_con_2021.csv": "CNPJ;VALOR\r\n11;12\r\n",
})
NO_CSV = _zip({"LEIAME.txt": "nada"})
TRUNCATED = GOOD_2021[: len(GOOD_2021) // 2]


@pytest.fixture()
def landing(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "lote_1", "itr_cia_aberta_2020.zip", t, GOOD_2020),
        (2, "lote_1", "itr_cia_aberta_2021.zip", t, GOOD_2021),
        (3, "lote_1", "itr_cia_aberta_2022.zip", t, NO_CSV),
        (4, "lote_1", "itr_cia_aberta_2023.zip", t, TRUNCATED),
        (5, "lote_2", "itr_cia_aberta_2021.zip", t + dt.timedelta(days=1), GOOD_2021),
        (6, "lote_1", "cad_cia_aberta.csv", t, "CNPJ_CIA;SIT\r\n1;ATIVO\r\n2\r\n".encode("cp1252")),
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_inventory_and_malformed_counts(spark, landing):
    parsed = archives.parse_landing(L.landing_files(landing))
    inv = {(r["arquivo_origem"], r["membro"]): (r["status"], r["registros"]) for r in L.archive_inventory(parsed).collect()}
    assert inv[("lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta_2020.csv")] == ("LIDO", 4)
    assert inv[("lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta_BPP_con_2020.CSV")] == ("IGNORADO", None)
    assert inv[("lote_1/itr_cia_aberta_2020.zip", "LEIAME.txt")] == ("IGNORADO", None)
    assert inv[("lote_1/itr_cia_aberta_2022.zip", None)] == ("SEM_CSV", None)
    assert inv[("lote_1/itr_cia_aberta_2022.zip", "LEIAME.txt")] == ("IGNORADO", None)
    assert inv[("lote_1/itr_cia_aberta_2023.zip", None)] == ("CORROMPIDO", None)
    assert inv[("lote_1/cad_cia_aberta.csv", "cad_cia_aberta.csv")] == ("LIDO", 2)
    counts = {(r["arquivo_origem"], r["membro"]): tuple(r)[2:] for r in L.malformed_counts(parsed).collect()}
    assert counts[("lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta_2020.csv")] == (3, 1, 1)
    assert counts[("lote_1/cad_cia_aberta.csv", "cad_cia_aberta.csv")] == (2, 1, 0)
    rejected = L.rejected_records(parsed).collect()
    assert [(r["membro"], r["linha"], r["registro"]) for r in rejected] == [("itr_cia_aberta_2020.csv", 3, "6;7;8;9")]


def test_routing_and_drift(spark, landing):
    parsed = archives.parse_landing(L.landing_files(landing), headers_only=True)
    routes = {(r["membro"], r["ano"]): r["tabela_destino"] for r in L.route_members(parsed).collect()}
    assert routes[("itr_cia_aberta_BPA_con_2020.csv", 2020)] == "itr_cia_aberta_bpa_con"
    assert routes[("itr_cia_aberta_2021.csv", 2021)] == "itr_cia_aberta"
    drift = {(r["arquivo_origem"], r["membro"]): r["colunas_novas"]
             for r in L.schema_drift(L.member_headers(parsed)).collect()}
    assert drift == {("lote_1/itr_cia_aberta_2021.zip", "itr_cia_aberta_2021.csv"): ["d"]}


def test_pending_and_ledger_status(spark, landing):
    t = dt.datetime(2024, 2, 1)
    ledger = spark.createDataFrame(
        [(1, t, "INFO", 2020, "lote_1/itr_cia_aberta_2020.zip", None, "Iniciando", False),
         (2, t, "INFO", 2020, "lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta", "Carregadas 3 linhas em itr_cia_aberta", True),
         (3, t, "SUCCESS", 2020, "lote_1/itr_cia_aberta_2020.zip", None, "Processamento concluído", None),
         (4, t + dt.timedelta(hours=1), "ERROR", 2020, "lote_1/itr_cia_aberta_2020.zip", None, "erro", False),
         (5, t, "ERROR", 2021, "lote_1/itr_cia_aberta_2021.zip", None, "erro", False)],
        LEDGER_SCHEMA,
    )
    pending = {r["arquivo_origem"]: r["pending"] for r in L.pending_archives(landing, ledger).collect()}
    assert pending["lote_1/itr_cia_aberta_2020.zip"] is False
    assert pending["lote_1/itr_cia_aberta_2021.zip"] is True
    status = {r["arquivo_origem"]: tuple(r)[1:] for r in L.ledger_file_status(ledger).collect()}
    first = status["lote_1/itr_cia_aberta_2020.zip"]
    assert first[0] == 4 and first[1] == "ERROR" and first[3] is True and first[4] is True and first[5] == 3


def test_ingest_loads_once_and_reruns_add_nothing(spark, landing, scratch):
    layout = IngestLayout(f"{scratch}/bronze")
    empty_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    first = {(r["arquivo_origem"], r["tabela_destino"]): tuple(r)[2:]
             for r in ingest_feed(spark, landing, empty_ledger, "ITR", layout).collect()}
    assert first == {
        ("lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta"): (3, 1, []),
        ("lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta_bpa_con"): (1, 0, []),
        ("lote_1/itr_cia_aberta_2021.zip", "itr_cia_aberta"): (1, 0, ["d"]),
        ("lote_1/itr_cia_aberta_2021.zip", "itr_cia_aberta_bpa_con"): (1, 0, []),
    }
    raw = spark.read.parquet(layout.raw("itr_cia_aberta"))
    assert raw.count() == 4
    padded = raw.filter(F.col("A") == "4").select("B", "C").collect()
    assert [tuple(r) for r in padded] == [("5", None)]
    assert raw.filter(F.col("A") == "x;y").count() == 1
    bpa = spark.read.parquet(layout.raw("itr_cia_aberta_bpa_con"))
    assert sorted(r["VALOR"] for r in bpa.collect()) == ["12", "Ações"]
    ledger = spark.read.parquet(layout.ledger)
    levels = {(r["arquivo_origem"], r["nivel_log"]) for r in ledger.collect()}
    assert ("lote_1/itr_cia_aberta_2022.zip", "WARNING") in levels
    assert ("lote_1/itr_cia_aberta_2023.zip", "ERROR") in levels
    assert ("lote_1/itr_cia_aberta_2022.zip", "SUCCESS") not in levels
    assert ("lote_1/itr_cia_aberta_2020.zip", "SUCCESS") in levels
    assert ledger.select("log_id").distinct().count() == ledger.count()

    again = ingest_feed(spark, landing, empty_ledger, "ITR", layout)
    assert {r["arquivo_origem"] for r in again.collect()} <= {"lote_1/itr_cia_aberta_2022.zip", "lote_1/itr_cia_aberta_2023.zip"}
    assert spark.read.parquet(layout.raw("itr_cia_aberta")).count() == 4
    assert spark.read.parquet(layout.raw("itr_cia_aberta_bpa_con")).count() == 2


def test_later_runs_know_old_headers_without_opening_old_files(spark, landing, scratch):
    layout = IngestLayout(f"{scratch}/bronze")
    empty_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    ingest_feed(spark, landing, empty_ledger, "ITR", layout).collect()
    # Made up for the test: the delivered bytes are gone, so opening an old file would lose its columns.
    emptied = landing.withColumn("content", F.lit(b"gone"))
    new = _zip({"itr_cia_aberta_2024.csv": "A;B;C;D;E\r\n1;2;3;4;5\r\n"})
    added = spark.createDataFrame([(9, "lote_3", "itr_cia_aberta_2024.zip", dt.datetime(2024, 3, 1), new)], LANDING_SCHEMA)
    again = ingest_feed(spark, emptied.union(added), empty_ledger, "ITR", layout)
    rows = {r["arquivo_origem"]: tuple(r)[1:] for r in again.collect() if r["arquivo_origem"].startswith("lote_3")}
    assert rows == {"lote_3/itr_cia_aberta_2024.zip": ("itr_cia_aberta", 1, 0, ["e"])}
    ids = [r["log_id"] for r in spark.read.parquet(layout.ledger).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


# A made-up annual-statement archive: one prefixed member, one without the prefix.
DFP_2019 = _zip({
    "dfp_cia_aberta_DRE_con_2019.csv": "CNPJ;VALOR\r\n1;2\r\n3;4\r\n",
    "extra_2019.csv": "A\r\n1\r\n",
})


def test_annual_feed_routes_members_and_feed_name_is_case_insensitive(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    landing = spark.createDataFrame([(1, "lote_1", "dfp_cia_aberta_2019.zip", t, DFP_2019)], LANDING_SCHEMA)
    empty_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    layout = IngestLayout(f"{scratch}/bronze")
    got = {(r["arquivo_origem"], r["tabela_destino"]): tuple(r)[2:4]
           for r in ingest_feed(spark, landing, empty_ledger, "dfp", layout).collect()}
    assert got == {
        ("lote_1/dfp_cia_aberta_2019.zip", "dfp_cia_aberta_dre_con"): (2, 0),
        ("lote_1/dfp_cia_aberta_2019.zip", "dfp_extra"): (1, 0),
    }
    assert spark.read.parquet(layout.raw("dfp_cia_aberta_dre_con")).count() == 2
    with pytest.raises(ValueError, match="unknown feed"):
        ingest_feed(spark, landing, empty_ledger, "XYZ", layout)


def _damaged(data: bytes, member: str) -> bytes:
    """The archive with some compressed bytes of one member overwritten."""
    info = zipfile.ZipFile(io.BytesIO(data)).getinfo(member)
    start = info.header_offset + 30 + len(member) + 4
    return data[:start] + b"\xff" * 12 + data[start + 12 :]


def _compressed(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text.encode("cp1252"))
    return buf.getvalue()


def test_one_bad_member_or_odd_header_stops_nothing(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    broken = _damaged(_compressed({"itr_cia_aberta_2019.csv": "A;B\r\n" + "1;2\r\n" * 500}), "itr_cia_aberta_2019.csv")
    long_field = "A;b;;A\r\n1;" + "x" * 200_000 + ";3;4\r\n;;5;6;7\r\n"
    rows = [
        (1, "l", "itr_cia_aberta_2019.zip", t, broken),
        (2, "l", "itr_cia_aberta_2020.zip", t, _compressed({"itr_cia_aberta_2020.csv": long_field})),
        (3, "l", "itr_cia_aberta_2021.zip", t, _compressed({"itr_cia_aberta_2021.csv": "a;B\r\n8;9\r\n"})),
    ]
    layout = IngestLayout(f"{scratch}/land")
    out = ingest_feed(spark, spark.createDataFrame(rows, LANDING_SCHEMA), None, "ITR", layout)
    assert {r.arquivo_origem: r.linhas_carregadas for r in out.collect()} == {"l/itr_cia_aberta_2020.zip": 1, "l/itr_cia_aberta_2021.zip": 1}
    raw = {r.metadata_arquivo_origem: r for r in spark.read.parquet(layout.raw("itr_cia_aberta")).collect()}
    first = raw["l/itr_cia_aberta_2020.zip"]
    assert (first["A"], len(first["B"]), first["coluna_3"], first["A_2"]) == ("1", 200_000, "3", "4")
    assert (raw["l/itr_cia_aberta_2021.zip"]["A"], raw["l/itr_cia_aberta_2021.zip"]["B"]) == ("8", "9")
    assert [r.registro for r in spark.read.parquet(layout.rejected).collect()] == [";;5;6;7"]
    levels = {(r.arquivo_origem, r.nivel_log) for r in spark.read.parquet(layout.ledger).collect()}
    assert ("l/itr_cia_aberta_2019.zip", "ERROR") in levels and ("l/itr_cia_aberta_2019.zip", "SUCCESS") not in levels


def test_first_run_with_only_unreadable_files(spark, scratch):
    rows = [(1, "l", "itr_cia_aberta_2020.zip", dt.datetime(2024, 1, 1), TRUNCATED)]
    out = ingest_feed(spark, spark.createDataFrame(rows, LANDING_SCHEMA), None, "ITR", IngestLayout(f"{scratch}/land"))
    assert out.count() == 0


def test_a_copy_of_a_file_loaded_earlier_still_loads(spark, landing, scratch):
    done = [(1, dt.datetime(2024, 1, 1), "SUCCESS", 2021, "lote_1/itr_cia_aberta_2021.zip", None, "ok", False)]
    prior, layout = spark.createDataFrame(done, LEDGER_SCHEMA), IngestLayout(f"{scratch}/land")
    first = {r.arquivo_origem for r in ingest_feed(spark, landing, prior, "ITR", layout).collect()}
    assert "lote_2/itr_cia_aberta_2021.zip" in first and "lote_1/itr_cia_aberta_2021.zip" not in first
    loaded = spark.read.parquet(layout.raw("itr_cia_aberta")).count()
    ingest_feed(spark, landing, prior, "ITR", layout)
    assert spark.read.parquet(layout.raw("itr_cia_aberta")).count() == loaded


def test_pending_years(spark, landing):
    done = [(1, dt.datetime(2024, 1, 1), "SUCCESS", 2021, "lote_2/itr_cia_aberta_2021.zip", None, "ok", False)]
    found = L.pending_years(landing, spark.createDataFrame(done, LEDGER_SCHEMA), 2019, 2021, ("ITR",))
    assert {(r.ano_referencia, r.situacao) for r in found.collect()} == {(2019, "AUSENTE"), (2020, "PENDENTE")}


def test_annual_archive_without_the_feed_in_a_member_name_and_with_an_unforeseen_error(spark, scratch, monkeypatch):
    # The archive and its values are made up for the test.
    t = dt.datetime(2024, 1, 1)
    archive = _zip({"cia_aberta_parecer_2019.csv": "cnpj;TEXTO\r\n1;ok\r\n"})
    landing = spark.createDataFrame(
        [(1, "lote_1", "dfp_cia_aberta_2019.zip", t, archive), (2, "lote_1", "dfp_cia_aberta_2020.zip", t, NO_CSV)], LANDING_SCHEMA
    )
    layout = IngestLayout(f"{scratch}/annual")
    loaded = ingest_feed(spark, landing, spark.createDataFrame([], LEDGER_SCHEMA), "DFP", layout).collect()
    assert [(r.tabela_destino, r.linhas_carregadas) for r in loaded] == [("dfp_cia_aberta_parecer", 1)]

    def broken(*_):
        yield ("p", "n", "m", archives.READ, 0, 1, 1, ["A"])
        raise LookupError("made up")

    monkeypatch.setattr(archives, "_member_rows", broken)
    assert [r[3] for r in archives._guarded_rows(("p", "n", "m", archives.READ, b"", 0, 0, 0), False)] == [archives.READ, archives.FAILED]


def test_a_damaged_member_and_undefined_bytes(spark):
    whole = b"A;B\r\n\x81x;\x9d\r\nlong enough to be damaged;2\r\n"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("itr_a_2020.csv", whole)
        z.writestr("itr_b_2020.csv", whole, zipfile.ZIP_STORED)
    content = buf.getvalue().replace(b"long enough", b"lost enough")
    files = spark.createDataFrame([("l/itr_2020.zip", "itr_2020.zip", content)], "arquivo_origem string, file_name string, content binary")
    rows = {(r.membro, r.linha): (r.status, r.campos) for r in archives.parse_landing(files).collect()}
    assert rows[("itr_a_2020.csv", 1)] == ("LIDO", ["\x81x", "\x9d"])
    assert {k: v for k, v in rows.items() if k[0] == "itr_b_2020.csv"} == {("itr_b_2020.csv", None): ("CORROMPIDO", None)}


def test_rejected_records_are_kept(spark, landing):
    counts, rejected = L.split_malformed(archives.parse_landing(L.landing_files(landing)))
    assert [tuple(r) for r in rejected.collect()] == [("lote_1/itr_cia_aberta_2020.zip", "itr_cia_aberta_2020.csv", 3, "6;7;8;9")]
    assert counts.agg(F.sum("linhas_rejeitadas")).first()[0] == 1
