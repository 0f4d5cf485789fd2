"""Small made-up inputs shaped like the landed tables, for hand-worked tests.

All company ids, names and amounts here are invented for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from ledgerspark.schemas import RAW_STATEMENT_COLUMNS

TITLES = {
    "BPA": "DF Consolidado - Balanço Patrimonial Ativo",
    "BPP": "DF Consolidado - Balanço Patrimonial Passivo",
    "DRE": "DF Consolidado - Demonstração do Resultado",
    "DRA": "DF Consolidado - Demonstração do Resultado Abrangente",
    "DMPL": "DF Consolidado - Demonstração das Mutações do Patrimônio Líquido",
    "DFC_MI": "DF Consolidado - Demonstração do Fluxo de Caixa (Método Indireto)",
    "DVA": "DF Consolidado - Demonstração de Valor Adicionado",
}

REGISTRY_COLUMNS = (
    "CNPJ_CIA", "DENOM_SOCIAL", "DENOM_COMERC", "DT_REG", "DT_CONST", "DT_CANCEL", "MOTIVO_CANCEL", "SIT",
    "DT_INI_SIT", "CD_CVM", "SETOR_ATIV", "TP_MERC", "CATEG_REG", "DT_INI_CATEG", "SIT_EMISSOR",
    "DT_INI_SIT_EMISSOR", "CONTROLE_ACIONARIO", "TP_ENDER", "LOGRADOURO", "MUN", "UF", "PAIS", "EMAIL",
    "AUDITOR", "metadata_data_carga", "metadata_arquivo_origem",
)


def company(n: int) -> str:
    """A made-up tax id in the feed's format."""
    return f"90.000.{n:03d}/0001-00"


def line(
    cnpj: str = company(1),
    code: str = "1",
    amount: str | None = "100",
    table: str = "BPA",
    version: str = "1",
    date: str = "2021-12-31",
    scale: str | None = "UNIDADE",
    period: str = "ÚLTIMO",
    label: str | None = None,
    title: str | None = None,
    equity_column: str | None = None,
    year: int = 2021,
    loaded_at: str = "2025-01-01 00:00:00.000000",
) -> tuple:
    values = {
        "CNPJ_CIA": cnpj,
        "DT_REFER": date,
        "VERSAO": version,
        "DENOM_CIA": f"EMPRESA {cnpj[7:10]} S.A.",
        "CD_CVM": "009999",
        "GRUPO_DFP": title if title is not None else TITLES[table],
        "MOEDA": "REAL",
        "ESCALA_MOEDA": scale,
        "ORDEM_EXERC": period,
        "DT_INI_EXERC": None,
        "DT_FIM_EXERC": date,
        "CD_CONTA": code,
        "DS_CONTA": label if label is not None else f"Conta {code}",
        "VL_CONTA": amount,
        "ST_CONTA_FIXA": "S",
        "COLUNA_DF": equity_column if table != "DMPL" or equity_column else "Patrimônio Líquido Consolidado",
        "metadata_data_carga": loaded_at,
        "metadata_arquivo_origem": f"dfp_cia_aberta_{year}.zip",
        "arquivo_membro": f"dfp_cia_aberta_{table}_con_{year}.csv",
    }
    return tuple(values[c] for c in RAW_STATEMENT_COLUMNS)


def lines_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in RAW_STATEMENT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def registry_row(cnpj: str = company(1), sector: str | None = "Energia", sit="ATIVO", market="BOLSA",
                 phase="FASE OPERACIONAL", state="SP", control="PRIVADO", category="Categoria A") -> tuple:
    values = dict.fromkeys(REGISTRY_COLUMNS)
    values.update(
        CNPJ_CIA=cnpj, DENOM_SOCIAL=f"EMPRESA {cnpj[7:10]} S.A.", SIT=sit, TP_MERC=market, SIT_EMISSOR=phase,
        SETOR_ATIV=sector, UF=state, CONTROLE_ACIONARIO=control, CATEG_REG=category,
        metadata_data_carga="2025-01-01 00:00:00", metadata_arquivo_origem="cad_cia_aberta.csv",
    )
    return tuple(values[c] for c in REGISTRY_COLUMNS)


def registry_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REGISTRY_COLUMNS))


CURATED_AUDIT_SCHEMA = (
    "CNPJ_CIA string, DENOM_CIA string, DT_REFER string, CD_CONTA string, CD_CONTA_QTD_DIGITOS int, "
    "VL_CONTA_TRATADO decimal(28,10), FLAG_RECONSTRUCAO boolean"
)


def curated_row(cnpj, code, amount, date="2021-12-31", rebuilt=False):
    value = None if amount is None else Decimal(str(amount))
    return (cnpj, "EMPRESA", date, code, len(code.replace(".", "")), value, rebuilt)
