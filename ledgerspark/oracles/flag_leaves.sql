-- flag_leaves: reference result stated in DuckDB SQL.
SELECT DISTINCT CNPJ_CIA, DT_REFER, VERSAO, CD_CONTA, IS_LEAF FROM consolidated
