"""Indicators, quarterly figures and revisions on rows built here."""

from __future__ import annotations

from decimal import Decimal

from ledgerspark.operators.indicators import (
    financial_indicators,
    quarterly_results,
    sector_benchmarks,
    trailing_year_results,
    value_added_distribution,
)
from ledgerspark.operators.revisions import restated_comparatives, table_revisions

CURATED = "CNPJ_CIA string, DT_REFER string, SETOR_ATIV string, DT_REFER_ANO int, CD_CONTA string, VL_CONTA_TRATADO decimal(28,10)"
LINES = "CNPJ_CIA string, DT_REFER string, CD_CONTA string, DS_CONTA string, VL_CONTA_TRATADO decimal(28,10)"


def _curated(spark, *rows):
    return spark.createDataFrame([(c, d, "S", int(d[:4]) if d[4] == "-" else None, code, None if v is None else Decimal(v)) for c, d, code, v in rows], CURATED)


def test_indicators_take_each_code_from_its_statement_and_compare_with_the_year_before(spark):
    balance = _curated(
        spark,
        ("a", "2020-12-31", "1", 100), ("a", "2020-12-31", "2.03", 40), ("a", "2020-12-31", "1.01", 30), ("a", "2020-12-31", "2.01", 0),
        ("a", "2020-12-31", "3.01", 999), ("b", "2020-02-29", "1", None),
    )
    income = _curated(
        spark,
        ("a", "2020-12-31", "3.01", 50), ("a", "2020-12-31", "3.01", 50), ("a", "2020-12-31", "3.11", 10),
        ("a", "2021-12-31", "3.01", 75), ("a", "2023-12-31", "3.01", 80), ("a", "31/12/2022", "3.01", 70),
    )
    found = {(r.CNPJ_CIA, r.DT_REFER): r for r in financial_indicators(balance, income).collect()}
    assert len(found) == 5
    first = found["a", "2020-12-31"]
    assert (first.receita, first.margem_liquida, first.endividamento, first.retorno_patrimonio) == (50, 0.2, 0.6, 0.25)
    assert first.liquidez_corrente is None and first.margem_bruta is None and first.crescimento_receita is None
    assert found["a", "2021-12-31"].crescimento_receita == 0.5
    assert found["a", "2023-12-31"].crescimento_receita is None
    assert found["a", "31/12/2022"].crescimento_receita is None
    assert found["b", "2020-02-29"].ativo_total is None


def test_quarterly_results_do_not_change_when_lines_repeat(spark):
    rows = [("dre", "a", "2020-03-31", "3.01", 10), ("dre", "a", "2021-03-31", "3.01", 15), ("bpa", "a", "2021-03-31", "1.01.01", 7), ("bpa", "a", "2021-03-31", "3.01", 99)]
    lines = spark.createDataFrame(
        [(t, c, d, code, Decimal(v)) for t, c, d, code, v in rows],
        "_origem_tabela string, CNPJ_CIA string, DT_REFER string, CD_CONTA string, VL_CONTA_TRATADO decimal(28,10)",
    )
    for given in (lines, lines.union(lines)):
        found = {r.DT_REFER: (r.receita, r.caixa, r.crescimento_receita) for r in quarterly_results(given, "bpa", "dre").collect()}
        assert found == {"2020-03-31": (10, None, None), "2021-03-31": (15, 7, 0.5)}


def test_revisions_pair_equal_rows_and_count_the_rest(spark):
    line = lambda code, label, amount, date="d": ("a", date, code, label, None if amount is None else Decimal(amount))
    before = spark.createDataFrame([line("1", "x", 1), line("1", "x", 1), line("2", "y", None), line("3", "z", 3), line("1", "x", 1, "same")], LINES)
    after = spark.createDataFrame([line("1", "x", 1), line("1", "x", 2), line("1", "x", 3), line("2", "y", None), line("1", "x", 1, "same")], LINES)
    assert [tuple(r) for r in table_revisions({"t": before}, {"t": after}).collect()] == [("t", "a", "d", 4, 4, 1, 1, 1)]
    assert [tuple(r) for r in table_revisions({"t": after}, {"t": before}).collect()] == [("t", "a", "d", 4, 4, 1, 1, 1)]
    assert table_revisions({"t": after}, {"t": after}).isEmpty()


def test_benchmarks_rank_companies_within_sector_and_year(spark):
    rows = [("a", "S", 2020, 0.3), ("b", "S", 2020, 0.2), ("c", "S", 2020, 0.2), ("d", "S", 2020, 0.1), ("e", "S", 2021, 0.5), ("f", None, 2020, 9.0), ("g", "S", 2020, None)]
    figures = spark.createDataFrame([(c, "d", s, y, v) for c, s, y, v in rows], "CNPJ_CIA string, DT_REFER string, SETOR_ATIV string, DT_REFER_ANO int, endividamento double")
    found = {r.CNPJ_CIA: (r.pares, r.mediana, r.posicao) for r in sector_benchmarks(figures, ("endividamento",)).collect()}
    assert found == {"a": (4, 0.2, 1), "b": (4, 0.2, 2), "c": (4, 0.2, 2), "d": (4, 0.2, 4), "e": (1, 0.5, 1)}


def test_added_value_is_split_among_those_who_share_it(spark):
    rows = [(c, code, v) for c, last in (("a", 9), ("b", 8), ("c", None)) for code, v in (("7.07", 100), ("7.08.01", 40), ("7.08.02", 30), ("7.08.03", 20), ("7.08.04", last))]
    rows += [("d", "7.08.01", 5), ("a", "7.08.01", 40)]
    lines = spark.createDataFrame([(c, "d", code, "", None if v is None else Decimal(v)) for c, code, v in rows], LINES)
    found = {r.CNPJ_CIA: (r.status, r.pct_pessoal) for r in value_added_distribution(lines).collect()}
    assert found == {"a": ("CONSISTENTE", 0.4), "b": ("INCONSISTENTE", 0.4), "c": ("INCONSISTENTE", 0.4), "d": ("SEM_DADOS", None)}


def test_fourth_quarter_is_what_the_year_leaves_and_twelve_months_need_four_quarters(spark):
    amount = lambda v: None if v is None else Decimal(v)
    quarters = [
        ("a", "2020-03-31", 20, 1), ("a", "2020-06-30", 30, None), ("a", "2020-09-30", 10, 1), ("a", "2020-10-31", 7, 7),
        ("a", "2021-03-31", 25, 2), ("b", "2020-03-31", 5, 5),
    ]
    years = [("a", "2020-12-31", 100, 9), ("b", "2020-12-31", 50, 5), ("a", "2021-06-30", 1, 1)]
    frame = lambda rows, profit: spark.createDataFrame(
        [(c, d, amount(r), amount(p)) for c, d, r, p in rows], f"CNPJ_CIA string, DT_REFER string, receita decimal(28,10), {profit} decimal(28,10)"
    )
    found = {(r.CNPJ_CIA, r.DT_REFER): tuple(r)[2:] for r in trailing_year_results(frame(quarters, "lucro"), frame(years, "lucro_liquido")).collect()}
    assert found == {
        ("a", "2020-03-31"): (20, 1, None, None), ("a", "2020-06-30"): (30, None, None, None), ("a", "2020-09-30"): (10, 1, None, None),
        ("a", "2020-12-31"): (40, None, 100, None), ("a", "2021-03-31"): (25, 2, 105, None),
        ("b", "2020-03-31"): (5, 5, None, None), ("b", "2020-12-31"): (None, None, None, None),
    }


def test_comparatives_count_as_restated_beyond_rounding_only(spark):
    schema = "_origem_tabela string, CNPJ_CIA string, DT_REFER string, DT_FIM_EXERC string, CD_CONTA string, VL_CONTA_TRATADO decimal(28,10)"
    frame = lambda *rows: spark.createDataFrame([(t, "a", d, e, c, None if v is None else Decimal(v)) for t, d, e, c, v in rows], schema)
    reported = frame(*[("t", "2020", "2020", c, v) for c, v in (("1", 50000), ("2", 50000), ("3", 7000), ("5", None))])
    later = frame(
        *[("t", "2021", "2020", c, v) for c, v in (("1", 51000), ("2", 51001), ("4", 7000), ("5", 10))],
        ("t", "2020", "2019", "1", 99999), ("u", "2021", "2020", "1", 99999), ("t", "2021", None, "1", 99999),
    )
    expected = [("2", 50000, 51001, 1001), ("3", 7000, 0, -7000), ("4", 0, 7000, 7000)]
    for a, b in ((reported, later), (reported.union(reported), later.union(later))):
        assert sorted(tuple(r)[4:] for r in restated_comparatives(a, b).collect()) == expected
