-- order_statement: reference result stated in DuckDB SQL.
SELECT _origem_tabela, CNPJ_CIA, DT_REFER, CD_CONTA, VERSAO, VL_CONTA_TRATADO FROM consolidated
ORDER BY _origem_tabela NULLS FIRST, CNPJ_CIA NULLS FIRST, DT_REFER NULLS FIRST, CD_CONTA NULLS FIRST
