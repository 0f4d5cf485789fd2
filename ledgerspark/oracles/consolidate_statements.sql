-- consolidate_statements: reference result stated in DuckDB SQL.
SELECT CNPJ_CIA, DT_REFER, DT_REFER_TRATADO, DT_REFER_ANO, VERSAO, DENOM_CIA, CD_CVM, GRUPO_DFP, GRUPO_DFP_TRATADO, MOEDA, ESCALA_MOEDA, ORDEM_EXERC, DT_FIM_EXERC, DT_FIM_EXERC_TRATADO, DT_FIM_EXERC_ANO, CD_CONTA, CD_CONTA_QTD_DIGITOS, DS_CONTA, VL_CONTA, VL_CONTA_TRATADO, ST_CONTA_FIXA, _origem_tabela, IS_LEAF FROM consolidated
