-- account_ancestors: reference result stated in DuckDB SQL.
SELECT CD_CONTA, array_to_string(parts[1:i], '.') AS ANCESTRAL, CAST(i AS INTEGER) AS NIVEL
FROM (SELECT DISTINCT CD_CONTA, string_split(CD_CONTA, '.') AS parts FROM filing_lines WHERE CD_CONTA IS NOT NULL) c,
     range(1, len(parts)) AS t(i)
