"""Hand-worked cases for the rules with edge semantics, on inputs built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import audit, hierarchy, identities, normalize, universe
from ledgerspark.operators.numbering import number_rows
from ledgerspark.plans import consolidate, curate
from ledgerspark.specs import (
    BALANCE_SHEET,
    CASH_FLOW,
    CASH_FLOW_IDENTITY_WITHOUT_FX,
    FIVE_RULES,
    INCOME_STATEMENT,
)

from .builders import (
    CURATED_AUDIT_SCHEMA,
    company,
    curated_row,
    line,
    lines_df,
    registry_df,
    registry_row,
)


def _d(x):
    return None if x is None else Decimal(str(x))


def test_scale_truncates_thousands_and_keeps_null_amounts(spark):
    rows = [
        line(cnpj=company(1), code="1.01", amount="12.7", scale=" mil "),
        line(cnpj=company(2), code="1.01", amount="-12.7", scale=" mil "),
        line(cnpj=company(3), code="1.01", amount="0.9", scale="Mil"),
        line(cnpj=company(4), code="1.01", amount="", scale="MIL"),
        line(cnpj=company(5), code="1.01", amount="N/D", scale="MIL"),
        line(cnpj=company(6), code="3.99.01.01", amount="1.25", scale="MIL", table="DRE"),
        line(cnpj=company(7), code="3.01", amount="12.7", scale="UNIDADE", table="DRE"),
        line(cnpj=company(8), code="1.01", amount="1.234,56", scale=None),
    ]
    out = normalize.normalize_amounts(normalize.current_period_lines(lines_df(spark, rows)))
    got = {r["CNPJ_CIA"]: r["VL_CONTA_TRATADO"] for r in out.collect()}
    assert got == {
        company(1): _d(12000), company(2): _d(-12000), company(4): None, company(5): None,
        company(6): _d("1.25"), company(7): _d("12.7"), company(8): None,
    }


def test_latest_version_is_numeric_and_per_table(spark):
    rows = [
        line(version="9", code="1"), line(version="9", code="1.01"),
        line(version="10", code="1"), line(version="10", code="1.01"),
        line(version="2", code="2", table="BPP"),
        line(version="x", code="2", table="BPP"),
    ]
    lines = normalize.current_period_lines(lines_df(spark, rows))
    numeric = sorted((r["_origem_tabela"], r["VERSAO"]) for r in normalize.latest_version(lines).collect())
    assert numeric == [("dfp_cia_aberta_bpa_con", "10")] * 2 + [("dfp_cia_aberta_bpp_con", "2")]
    text = sorted((r["_origem_tabela"], r["VERSAO"]) for r in normalize.latest_version(lines, numeric=False).collect())
    assert text == [("dfp_cia_aberta_bpa_con", "9")] * 2 + [("dfp_cia_aberta_bpp_con", "x")]


def test_zero_in_latest_version_does_not_bring_back_older(spark):
    rows = [line(version="1", amount="5"), line(version="2", amount="0")]
    lines = normalize.current_period_lines(lines_df(spark, rows))
    assert normalize.normalize_amounts(normalize.latest_version(lines)).count() == 0


def test_current_period_and_equity_column(spark):
    rows = [
        line(code="5.01", table="DMPL", equity_column="Patrimonio Liquido Consolidado"),
        line(code="5.02", table="DMPL", equity_column="Capital Social"),
        line(code="1", period="PENÚLTIMO"),
        line(code="1", table="BPA", title="x"),
    ]
    df = lines_df(spark, rows).union(
        lines_df(spark, [line(code="9")]).withColumn("arquivo_membro", F.lit("dfp_cia_aberta_BPA_ind_2021.csv"))
    )
    got = sorted(r["CD_CONTA"] for r in normalize.current_period_lines(df).collect())
    assert got == ["1", "5.01"]


def test_classify_titles(spark):
    titles = spark.createDataFrame(
        [("Demonstração do Resultado Abrangente",), ("Notas",), ("DF Consolidado - Balanco Patrimonial Ativo",),
         (None,), ("  df individual - balanço patrimonial passivo ",)],
        "GRUPO_DFP string",
    )
    got = [r["GRUPO_DFP_TRATADO"] for r in normalize.classify_statement(titles).collect()]
    assert got == ["DRA", "VALIDAR", "VALIDAR", "VALIDAR", "BP"]


def test_sector_rules_six_and_five(spark):
    reg = registry_df(
        spark,
        [registry_row(company(1), "Bancos"), registry_row(company(2), "bancos"),
         registry_row(company(3), "Adm. de Imóveis"), registry_row(company(4), None),
         registry_row(company(5), "Energia", sit=None)],
    )
    six = sorted(r["CNPJ_CIA"] for r in universe.select_eligible(reg).collect())
    five = sorted(r["CNPJ_CIA"] for r in universe.select_eligible(reg, FIVE_RULES).collect())
    assert six == [company(2), company(4)]
    assert five == [company(2), company(3), company(4)]


def test_registry_duplicates_never_multiply_lines(spark):
    reg = registry_df(spark, [registry_row(company(1), "B"), registry_row(company(1), "A"), registry_row(company(1), "A")])
    lines = lines_df(spark, [line(code="1", amount="10"), line(code="1.01", amount="10")])
    cons = consolidate.consolidate_statements(lines, reg)
    assert cons.count() == 2
    dim = universe.company_dimension(reg)
    assert [tuple(r) for r in dim.collect()] == [(company(1), "A")]
    assert curate.curate_statement(cons, dim, BALANCE_SHEET).count() == 2
    compat = consolidate.consolidate_statements(lines, reg, compat=True)
    assert compat.count() == 6


def test_labels_are_whole_value_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("DRE", "Receita Bruta"), ("DRE", "receita bruta"), ("BP", "Ativo Circulante "), ("DFC", None)],
        "GRUPO_DFP_TRATADO string, DS_CONTA string",
    )
    got = [(r["DS_CONTA"], r["FLAG_NORMALIZACAO"]) for r in hierarchy.canonicalize_labels(df).collect()]
    assert got == [("RECEITA LÍQUIDA", True), ("receita bruta", False), ("Ativo Circulante ", False), (None, False)]


def test_leaf_flags_use_whole_segments(spark):
    df = spark.createDataFrame(
        [(company(1), "d", "1", c) for c in ("1", "1.01.01", "1.1", "1.10")] + [(company(2), "d", "1", "1.1")],
        "CNPJ_CIA string, DT_REFER string, VERSAO string, CD_CONTA string",
    )
    got = {(r["CNPJ_CIA"], r["CD_CONTA"]): r["IS_LEAF"] for r in hierarchy.leaf_flags(df).collect()}
    assert got == {
        (company(1), "1"): False, (company(1), "1.01.01"): True, (company(1), "1.1"): True,
        (company(1), "1.10"): True, (company(2), "1.1"): True,
    }


def test_ancestors(spark):
    df = spark.createDataFrame([("1.01.02",), ("1",), (None,), ("1.01.02",)], "CD_CONTA string")
    got = sorted(tuple(r) for r in hierarchy.account_ancestors(df).collect())
    assert got == [("1.01.02", "1", 1), ("1.01.02", "1.01", 2)]


def test_level_labels_per_filing_and_global(spark):
    rows = [
        ("BP", company(1), "2021-12-31", "1", "1", "Ativo"), ("BP", company(1), "2021-12-31", "1", "1.01", "X"),
        ("BP", company(1), "2021-12-31", "1", "1.01.01", "Caixa"),
        ("BP", company(2), "2021-12-31", "1", "1.01", "Y"), ("BP", company(2), "2021-12-31", "1", "1.01.01", "Caixa"),
    ]
    df = spark.createDataFrame(rows, "GRUPO_DFP_TRATADO string, CNPJ_CIA string, DT_REFER string, VERSAO string, CD_CONTA string, DS_CONTA string")
    per = {(r["CNPJ_CIA"], r["CD_CONTA"]): tuple(r[f"DS_NIVEL_{i}"] for i in range(1, 4)) for r in hierarchy.level_labels(df).collect()}
    assert per[(company(1), "1.01.01")] == ("Ativo", "X", "Caixa")
    assert per[(company(2), "1.01.01")] == (None, "Y", "Caixa")
    glob = {r["CD_CONTA"]: tuple(r[f"DS_NIVEL_{i}"] for i in range(1, 4)) for r in hierarchy.level_labels_global(df).collect()}
    assert glob["1.01.01"] == ("Ativo", "Y", "Caixa")


def _bp_lines(spark):
    rows = [
        ("A", "1", False, 100), ("A", "1.01", False, 60), ("A", "1.01.01", True, 40), ("A", "1.01.02", True, 10),
        ("A", "1.02", True, 40), ("B", "1", False, 30), ("B", "1.01", True, 30),
    ]
    return spark.createDataFrame(
        [(c, "d", "1", code, leaf, _d(v)) for c, code, leaf, v in rows],
        "CNPJ_CIA string, DT_REFER string, VERSAO string, CD_CONTA string, IS_LEAF boolean, VL_CONTA_TRATADO decimal(28,10)",
    )


def test_rebuild_parents_default_and_compat(spark):
    df = _bp_lines(spark)
    default = {(r["CNPJ_CIA"], r["CD_CONTA"]): (r["VL_CONTA_TRATADO"], r["FLAG_RECONSTRUCAO"])
               for r in hierarchy.rebuild_parents(df).collect()}
    assert default[("A", "1")] == (_d(90), True)
    assert default[("A", "1.01")] == (_d(50), True)
    assert default[("B", "1")] == (_d(30), False)
    assert default[("B", "1.01")] == (_d(30), False)
    compat = {(r["CNPJ_CIA"], r["CD_CONTA"]): (r["VL_CONTA_TRATADO"], r["FLAG_RECONSTRUCAO"])
              for r in hierarchy.rebuild_parents(df, mode="compat").collect()}
    assert compat[("A", "1")] == (_d(40), True)
    assert compat[("A", "1.01")] == (_d(50), True)
    assert compat[("A", "1.02")] == (_d(40), False)
    assert compat[("B", "1")] == (_d(30), True)
    assert compat[("B", "1.01")] == (None, True)
    again = hierarchy.rebuild_parents(hierarchy.rebuild_parents(df).drop("FLAG_RECONSTRUCAO"))
    assert {r["VL_CONTA_TRATADO"] for r in again.collect()} == set(v for v, _ in default.values())


def _status(spark, identity, rows):
    df = spark.createDataFrame(
        [(c, "d", "1", code, _d(v)) for c, code, v in rows],
        "CNPJ_CIA string, DT_REFER string, VERSAO string, CD_CONTA string, VL_CONTA_TRATADO decimal(28,10)",
    )
    return {r["CNPJ_CIA"]: r["STATUS_MATH"] for r in identities.identity_status(df, identity).collect()}


def test_balance_identity(spark):
    rows = [("a", "1.01", 100), ("a", "2.01", 101), ("b", "1.01", 100), ("b", "2.01", 102), ("c", "1.01", 100),
            ("d", "1.01", 100), ("d", "2.01", None), ("d", "2.01.01", 100)]
    assert _status(spark, BALANCE_SHEET.identity, rows) == {
        "a": "BALANCEADO", "b": "DESEQUILIBRADO", "c": "SEM_DADOS", "d": "DESEQUILIBRADO"}


def test_income_identity(spark):
    rows = [(c, "3.01", 100) for c in "abc"] + [(c, "3.02", -60) for c in "abc"] + [("a", "3.03", 41), ("b", "3.03", 42)]
    assert _status(spark, INCOME_STATEMENT.identity, rows) == {
        "a": "CONSISTENTE", "b": "INCONSISTENTE", "c": "SEM_DADOS"}


def test_cash_flow_identity_with_and_without_exchange_term(spark):
    rows = [("a", "6.01", 100), ("a", "6.02", -30), ("a", "6.03", -20), ("a", "6.04", 5), ("a", "6.05", 55),
            ("b", "6.01", 100), ("b", "6.02", -30), ("b", "6.05", 70)]
    assert _status(spark, CASH_FLOW.identity, rows) == {"a": "CONSISTENTE", "b": "SEM_DADOS"}
    assert _status(spark, CASH_FLOW_IDENTITY_WITHOUT_FX, rows) == {"a": "INCONSISTENTE", "b": "SEM_DADOS"}


def test_validation_rate_ignores_no_data(spark):
    statuses = spark.createDataFrame([("BALANCEADO",), ("DESEQUILIBRADO",), ("SEM_DADOS",)], "STATUS_MATH string")
    empty = spark.createDataFrame([("SEM_DADOS",)], "STATUS_MATH string")
    got = {r["demonstracao"]: tuple(r)[1:] for r in identities.validation_rate({"BP": statuses, "DRE": empty}).collect()}
    assert got == {"BP": (1, 2, 50.0), "DRE": (0, 0, 0.0)}


def _curated(spark, rows):
    return spark.createDataFrame(rows, CURATED_AUDIT_SCHEMA)


def test_root_balance_audit_tolerance(spark):
    rows = [curated_row("a", "1", "100.01"), curated_row("a", "2", "100"),
            curated_row("b", "1", "100.02"), curated_row("b", "2", "100"),
            curated_row("c", "1.01", "5")]
    got = {r["CNPJ_CIA"]: r["status"] for r in audit.root_balance_audit(_curated(spark, rows)).collect()}
    assert got == {"a": "OK", "b": "DESBALANCEADO", "c": "OK"}


def test_parent_child_audit_counts_each_child_once(spark):
    rows = [curated_row("a", "3.04", 5000), curated_row("a", "3.04", 5000), curated_row("a", "3.04.01", 4000),
            curated_row("b", "3.04", 5000), curated_row("b", "3.04.01", 3999), curated_row("b", "3.04.01.5", 7)]
    got = {(r["CNPJ_CIA"], r["CD_CONTA"]): (r["soma_filhos"], r["status"])
           for r in audit.parent_child_audit(_curated(spark, rows)).collect()}
    assert got == {("a", "3.04"): (_d(4000), "OK"), ("b", "3.04"): (_d(3999), "DESBALANCEADO")}


def test_cash_flow_audit_verdicts(spark):
    cases = {"a": (0, 0), "b": (1001, 1000), "c": (1010, 1000), "d": (1011, 1000), "e": (5, 0)}
    rows = []
    for c, (flows, change) in cases.items():
        rows += [curated_row(c, "6.01", flows), curated_row(c, "6.05", change)]
    rows.append(curated_row("f", "6.01", 1010))
    rows.append(curated_row("f", "6.05", 1000, rebuilt=True))
    got = {r["CNPJ_CIA"]: r["status"] for r in audit.cashflow_identity_audit(_curated(spark, rows)).collect()}
    assert got == {"a": "ZERADO", "b": "OK", "c": "EFEITO_CAMBIAL", "d": "DIVERGE", "e": "DIVERGE", "f": "DIVERGE"}


def test_cash_reconciliation_verdicts(spark):
    closing = {"a": 11000, "b": 16000, "c": 8999, "d": 16001, "e": 16001, "f": None}
    dfc, bp = [], []
    for c, s in closing.items():
        dfc.append(curated_row(c, "6.05.02", s, rebuilt=(c == "e")))
        bp += [curated_row(c, "1.01.01", 10000), curated_row(c, "1.01.02", 5000)]
    dfc.append(curated_row("g", "6.05.02", 1))
    got = {r["CNPJ_CIA"]: r["status"] for r in audit.reconcile_cash(_curated(spark, dfc), _curated(spark, bp)).collect()}
    assert got == {"a": "IDENTICO", "b": "CPC03", "c": "CAIXA_RESTRITO", "d": "CPC31", "e": "ERRO_RECONSTRUCAO",
                   "f": "VERIFICAR", "g": "SEM_BP"}


def test_cash_without_an_amount_counts_as_zero(spark):
    dfc = spark.createDataFrame([("a", "d", "6.05.02", Decimal(5000), False), ("b", "d", "6.05.02", Decimal(5000), False)],
                                "CNPJ_CIA string, DT_REFER string, CD_CONTA string, VL_CONTA_TRATADO decimal(28,10), FLAG_RECONSTRUCAO boolean")
    bp = spark.createDataFrame([("a", "d", "1.01.01", None), ("b", "d", "1.01.01", None), ("b", "d", "1.01.02", Decimal(7000))],
                               "CNPJ_CIA string, DT_REFER string, CD_CONTA string, VL_CONTA_TRATADO decimal(28,10)")
    got = {r["CNPJ_CIA"]: (r["caixa_bp"], r["aplicacoes_bp"], r["status"]) for r in audit.reconcile_cash(dfc, bp).collect()}
    assert got == {"a": (0, 0, "CPC31"), "b": (0, 7000, "CPC03")}


def test_row_numbers_follow_the_order_over_many_partitions(spark):
    values = [(k * 7919) % 1000 for k in range(1000)] + [None, None]
    df = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "v int, k int").repartition(13)
    got = number_rows(df, [F.asc_nulls_last("v"), F.col("k")], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 1003))
    assert [r["v"] for r in got] == [*range(1000), None, None]
    assert number_rows(df.limit(0), [F.col("v")], "n").count() == 0


def test_coverage_parity_always_three_rows(spark):
    empty = _curated(spark, [])
    got = sorted(tuple(r) for r in audit.coverage_parity(empty, empty).collect())
    assert got == [("ambos", 0), ("so_bp", 0), ("so_dre", 0)]


def test_funnel_removals_add_up(spark):
    reg = registry_df(
        spark,
        [registry_row(company(i), s, sit=sit) for i, (s, sit) in enumerate(
            [("Bancos", "ATIVO"), (None, "ATIVO"), ("Energia", None), ("Seguradora", "ATIVO"), ("Energia", "ATIVO")])],
    )
    rows = [tuple(r) for r in universe.eligibility_funnel(reg).orderBy("etapa").collect()]
    assert rows[0][:3] == (0, 5, 0)
    assert sum(r[2] for r in rows) + rows[-1][1] == 5
    assert rows[-1][1] == universe.select_eligible(reg, FIVE_RULES).count()


def test_line_flags_and_sums_follow_the_account_tree(spark):
    rows = [("1", 9), ("1", 9), ("1.01", 3), ("1.01.01", 1), ("1.01.01", 1), ("1.010", 4), ("1-1", 5), ("2", 7)]
    lines = spark.createDataFrame([("f", "BP", c, Decimal(v)) for c, v in rows], "k string, GRUPO_DFP_TRATADO string, CD_CONTA string, VL_CONTA_TRATADO decimal(28,10)")
    found = hierarchy.with_line_leaf_sums(hierarchy.with_leaf_flags(lines, ["k"]), ["BP"], ["k"]).collect()
    assert sorted((r.CD_CONTA, r.IS_LEAF, r._sum) for r in found if not r.IS_LEAF) == [("1", False, 6), ("1", False, 6), ("1.01", False, 2)]
    assert sorted(r.CD_CONTA for r in found if r.IS_LEAF) == ["1-1", "1.01.01", "1.01.01", "1.010", "2"]
    assert all(r._sum is None for r in found if r.IS_LEAF)
