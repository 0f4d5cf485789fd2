"""Fixed rules of the Brazilian regulator's open-company feeds.

Every value here is data that results depend on: status codes, sector
patterns, statement titles and the canonical account-label dictionaries.
They are kept together, in their natural order, so that a reader can check
them against the published feed documentation.
"""

from __future__ import annotations

# Registry status values a comparable company must carry (exact text).
ACTIVE_STATUS = "ATIVO"
LISTED_MARKET = "BOLSA"
OPERATING_PHASE = "FASE OPERACIONAL"

# Sector LIKE patterns that exclude holding, banking, insurance, finance,
# securitisation and real-estate administration companies (case-sensitive).
SECTOR_EXCLUSIONS = (
    "%Emp. Adm. Part%",
    "%Banc%",
    "%Segurad%",
    "%Financeira%",
    "%Securitiz%",
    "%Adm.%Imóv%",
)
# The analysis notebook's list lacks the real-estate administration rule.
SECTOR_EXCLUSIONS_FIVE = SECTOR_EXCLUSIONS[:5]

# The seven consolidated annual statement tables, in feed order.
STATEMENT_TABLES = (
    "dfp_cia_aberta_bpa_con",
    "dfp_cia_aberta_bpp_con",
    "dfp_cia_aberta_dre_con",
    "dfp_cia_aberta_dra_con",
    "dfp_cia_aberta_dmpl_con",
    "dfp_cia_aberta_dfc_mi_con",
    "dfp_cia_aberta_dva_con",
)
EQUITY_TABLE = "dfp_cia_aberta_dmpl_con"
# ILIKE pattern of the consolidated-equity column of the equity statement.
EQUITY_TOTAL_COLUMN = "Patrim%nio%L%quido%Consolidado"

CURRENT_PERIOD = "ÚLTIMO"
PRIOR_PERIOD = "PENÚLTIMO"

# Scale rule: amounts whose upper-cased, trimmed scale contains this word are
# thousands; per-share codes under the exempt prefix are never scaled.
THOUSANDS_WORD = "MIL"
THOUSANDS_FACTOR = 1000
SCALE_EXEMPT_PREFIX = "3.99"

# Statement type by the first phrase contained in the upper-cased, trimmed
# statement title; anything else is left for review.
STATEMENT_TITLE_RULES = (
    ("BALANÇO PATRIMONIAL", "BP"),
    ("MUTAÇÕES DO PATRIMÔNIO", "DMPL"),
    ("RESULTADO ABRANGENTE", "DRA"),
    ("VALOR ADICIONADO", "DVA"),
    ("FLUXO DE CAIXA", "DFC"),
    ("DEMONSTRAÇÃO DO RESULTADO", "DRE"),
)
UNCLASSIFIED_STATEMENT = "VALIDAR"

# Canonical balance-sheet labels: reported label -> canonical label.
BALANCE_SHEET_LABELS = {
    "Ativo Total": "ATIVO TOTAL",
    "Ativo Circulante": "ATIVO CIRCULANTE",
    "Ativo Não Circulante": "ATIVO NÃO CIRCULANTE",
    "Realizável a Longo Prazo": "REALIZÁVEL A LONGO PRAZO",
    "Investimentos": "INVESTIMENTOS",
    "Imobilizado": "IMOBILIZADO",
    "Intangível": "INTANGÍVEL",
    "Passivo Total": "PASSIVO TOTAL",
    "Passivo Circulante": "PASSIVO CIRCULANTE",
    "Passivo Não Circulante": "PASSIVO NÃO CIRCULANTE",
    "Patrimônio Líquido Consolidado": "PATRIMÔNIO LÍQUIDO",
    "Patrimônio Líquido": "PATRIMÔNIO LÍQUIDO",
    "Capital Social Realizado": "CAPITAL SOCIAL REALIZADO",
    "Reservas de Capital": "RESERVAS DE CAPITAL",
    "Reservas de Lucros": "RESERVAS DE LUCROS",
    "Lucros/Prejuízos Acumulados": "LUCROS/PREJUÍZOS ACUMULADOS",
    "Outros Resultados Abrangentes": "OUTROS RESULTADOS ABRANGENTES",
}

# Canonical income-statement labels: reported label -> canonical label.
INCOME_STATEMENT_LABELS = {
    "Receita de Venda de Bens e/ou Serviços": "RECEITA LÍQUIDA",
    "Receita Bruta": "RECEITA LÍQUIDA",
    "Receita Líquida": "RECEITA LÍQUIDA",
    "Custo dos Bens e/ou Serviços Vendidos": "CUSTO DAS VENDAS",
    "Custo das Mercadorias Vendidas": "CUSTO DAS VENDAS",
    "Resultado Bruto": "LUCRO BRUTO",
    "Lucro Bruto": "LUCRO BRUTO",
    "Despesas com Vendas": "DESPESAS DE VENDAS",
    "Despesas Gerais e Administrativas": "DESPESAS G&A",
    "Outras Receitas e Despesas Operacionais": "OUTRAS RECEITAS/DESPESAS OPERACIONAIS",
    "Resultado Antes do Resultado Financeiro e dos Tributos": "EBIT",
    "Resultado Financeiro": "RESULTADO FINANCEIRO",
    "Receitas Financeiras": "RECEITAS FINANCEIRAS",
    "Despesas Financeiras": "DESPESAS FINANCEIRAS",
    "Resultado Antes dos Tributos sobre o Lucro": "RESULTADO ANTES IR/CS",
    "Imposto de Renda e Contribuição Social sobre o Lucro": "IR E CSLL",
    "Resultado Líquido das Operações Continuadas": "LUCRO OPERAÇÕES CONTINUADAS",
    "Resultado Líquido de Operações Descontinuadas": "RESULTADO OPERAÇÕES DESCONTINUADAS",
    "Lucro/Prejuízo Consolidado do Período": "LUCRO LÍQUIDO",
    "Lucro/Prejuízo do Período": "LUCRO LÍQUIDO",
    "Atribuído a Sócios da Empresa Controladora": "LUCRO LÍQUIDO CONTROLADORA",
    "Atribuído a Sócios Não Controladores": "LUCRO LÍQUIDO NÃO CONTROLADORES",
}

# Canonical cash-flow labels (indirect method): reported -> canonical.
CASH_FLOW_LABELS = {
    "Caixa Líquido Atividades Operacionais": "FCO - FLUXO DE CAIXA OPERACIONAL",
    "Caixa Gerado nas Operações": "FCO - FLUXO DE CAIXA OPERACIONAL",
    "Caixa Líquido Atividades de Investimento": "FCI - FLUXO DE CAIXA DE INVESTIMENTO",
    "Caixa Líquido Atividades de Financiamento": "FCF - FLUXO DE CAIXA DE FINANCIAMENTO",
    "Variação Cambial sobre Caixa e Equivalentes": "VARIAÇÃO CAMBIAL SOBRE CAIXA",
    "Aumento (Redução) de Caixa e Equivalentes": "VARIAÇÃO LÍQUIDA DE CAIXA",
    "Variação Líquida de Caixa e Equivalentes": "VARIAÇÃO LÍQUIDA DE CAIXA",
    "Caixa e Equivalentes Caixa Início do Período": "SALDO INICIAL DE CAIXA",
    "Caixa e Equivalentes Caixa Final do Período": "SALDO FINAL DE CAIXA",
}

LABELS_BY_STATEMENT = {
    "BP": BALANCE_SHEET_LABELS,
    "DRE": INCOME_STATEMENT_LABELS,
    "DFC": CASH_FLOW_LABELS,
}

# Identity verdicts stored on curated lines.
NO_DATA = "SEM_DADOS"
NOT_APPLICABLE = "NAO_APLICAVEL"

# Layer table names.
ELIGIBLE_TABLE = "n0_empresas_selecionadas"
CONSOLIDATED_TABLE = "n0_dfp_cia_aberta"
CURATED_TABLES = {"BP": "n1_bp", "DRE": "n1_dre", "DFC": "n1_dfc"}

# Bronze feeds: file prefix, whether files are yearly ZIP archives.
FEEDS = {
    "DFP": ("dfp", True),  # members of early years lack this token only
    "ITR": ("itr_cia_aberta", True),
    "FRE": ("fre_cia_aberta", True),
    "CAD": ("cad_cia_aberta", False),
}
REGISTRY_FILE = "cad_cia_aberta.csv"
DEFAULT_FIRST_YEAR = 2010

# Load ledger levels.
LEDGER_LEVELS = ("INFO", "WARNING", "ERROR", "FATAL", "SUCCESS")
