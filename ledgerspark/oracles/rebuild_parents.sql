-- rebuild_parents: reference result stated in DuckDB SQL.
SELECT CNPJ_CIA, DT_REFER, VERSAO, CD_CONTA, IS_LEAF, VL_CONTA_TRATADO, FLAG_RECONSTRUCAO FROM bp_rebuilt
