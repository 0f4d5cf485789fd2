"""Column contracts of the layer tables and the schema-conforming step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import presets

# Consolidated statement table: 23 columns in this order.
CONSOLIDATED = (
    ("CNPJ_CIA", "string"),
    ("DT_REFER", "string"),
    ("DT_REFER_TRATADO", "date"),
    ("DT_REFER_ANO", "int"),
    ("VERSAO", "string"),
    ("DENOM_CIA", "string"),
    ("CD_CVM", "string"),
    ("GRUPO_DFP", "string"),
    ("GRUPO_DFP_TRATADO", "string"),
    ("MOEDA", "string"),
    ("ESCALA_MOEDA", "string"),
    ("ORDEM_EXERC", "string"),
    ("DT_FIM_EXERC", "string"),
    ("DT_FIM_EXERC_TRATADO", "date"),
    ("DT_FIM_EXERC_ANO", "int"),
    ("CD_CONTA", "string"),
    ("CD_CONTA_QTD_DIGITOS", "int"),
    ("DS_CONTA", "string"),
    ("VL_CONTA", "string"),
    ("VL_CONTA_TRATADO", "decimal(28,10)"),
    ("ST_CONTA_FIXA", "string"),
    ("_origem_tabela", "string"),
    ("IS_LEAF", "boolean"),
)

# Curated statement tables (balance sheet, income, cash flow): 29 columns.
CURATED = (
    ("CNPJ_CIA", "string"),
    ("SETOR_ATIV", "string"),
    ("DT_REFER", "string"),
    ("DT_REFER_TRATADO", "date"),
    ("DT_REFER_ANO", "int"),
    ("VERSAO", "string"),
    ("DENOM_CIA", "string"),
    ("CD_CVM", "string"),
    ("GRUPO_DFP_TRATADO", "string"),
    ("DT_FIM_EXERC_TRATADO", "date"),
    ("DT_FIM_EXERC_ANO", "int"),
    ("CD_CONTA", "string"),
    ("CD_CONTA_QTD_DIGITOS", "int"),
    ("DS_CONTA", "string"),
    ("DS_CONTA_REPORTADA", "string"),
    ("FLAG_NORMALIZACAO", "boolean"),
    ("FLAG_RECONSTRUCAO", "boolean"),
    ("STATUS_MATH", "string"),
    ("CONTA_NOME_COMPLETO", "string"),
    ("VL_CONTA_TRATADO", "decimal(28,10)"),
    ("ST_CONTA_FIXA", "string"),
    ("ST_CONTA_FIXA_REPORTADA", "string"),
    ("IS_LEAF", "boolean"),
    ("DS_NIVEL_1", "string"),
    ("DS_NIVEL_2", "string"),
    ("DS_NIVEL_3", "string"),
    ("DS_NIVEL_4", "string"),
    ("DS_NIVEL_5", "string"),
    ("_origem_tabela", "string"),
)

# The curated columns that all others follow from: two lines are equal if these are.
LINE_IDENTITY = (
    "CNPJ_CIA", "DT_REFER", "VERSAO", "DENOM_CIA", "CD_CVM", "DT_FIM_EXERC_TRATADO", "CD_CONTA",
    "DS_CONTA_REPORTADA", "VL_CONTA_TRATADO", "ST_CONTA_FIXA", "_origem_tabela",
)

# Raw statement line columns (all text) as landed from the annual archives.
RAW_STATEMENT_COLUMNS = (
    "CNPJ_CIA", "DT_REFER", "VERSAO", "DENOM_CIA", "CD_CVM", "GRUPO_DFP", "MOEDA",
    "ESCALA_MOEDA", "ORDEM_EXERC", "DT_INI_EXERC", "DT_FIM_EXERC", "CD_CONTA",
    "DS_CONTA", "VL_CONTA", "ST_CONTA_FIXA", "COLUNA_DF", "metadata_data_carga",
    "metadata_arquivo_origem", "arquivo_membro",
)


def select_contract(df: DataFrame, contract) -> DataFrame:
    """Exactly the contract's columns, in order, cast to their types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in contract])


def conform_schema(df: DataFrame, contract=CURATED) -> DataFrame:
    """Rename status columns, fill absent contract columns, return them in order.

    Absent columns get defaults: the status is not applicable, flags are
    false, the full name is derived from code and label, the rest is NULL.
    """
    for old in ("STATUS_DFC", "STATUS_BALANCO"):
        if old in df.columns:
            df = df.withColumnRenamed(old, "STATUS_MATH")
    defaults = {
        "STATUS_MATH": F.lit(presets.NOT_APPLICABLE),
        "FLAG_NORMALIZACAO": F.lit(False),
        "FLAG_RECONSTRUCAO": F.lit(False),
        "IS_LEAF": F.lit(False),
        "CONTA_NOME_COMPLETO": F.concat(F.col("CD_CONTA"), F.lit(" - "), F.col("DS_CONTA")),
    }
    missing = {name: defaults.get(name, F.lit(None)) for name, _ in contract if name not in df.columns}
    if missing:
        df = df.withColumns(missing)
    return select_contract(df, contract)
