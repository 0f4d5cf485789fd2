-- canonicalize_labels: reference result stated in DuckDB SQL.
SELECT DISTINCT GRUPO_DFP_TRATADO, DS_CONTA_REPORTADA, DS_CONTA, FLAG_NORMALIZACAO FROM statement_lines
