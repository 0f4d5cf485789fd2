-- statement_with_sector: reference result stated in DuckDB SQL.
SELECT CNPJ_CIA, DT_REFER, VERSAO, GRUPO_DFP_TRATADO, CD_CONTA, DS_CONTA_REPORTADA AS DS_CONTA, VL_CONTA_TRATADO, SETOR_ATIV
FROM statement_lines
