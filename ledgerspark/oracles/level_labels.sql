-- level_labels: reference result stated in DuckDB SQL.
SELECT DISTINCT GRUPO_DFP_TRATADO, CNPJ_CIA, DT_REFER, VERSAO, CD_CONTA, DS_NIVEL_1, DS_NIVEL_2, DS_NIVEL_3, DS_NIVEL_4, DS_NIVEL_5
FROM leveled
