-- coverage_parity: reference result stated in DuckDB SQL.
parity AS (
    SELECT CAST(count(*) FILTER (WHERE b AND NOT d) AS BIGINT) AS so_bp, CAST(count(*) FILTER (WHERE d AND NOT b) AS BIGINT) AS so_dre,
           CAST(count(*) FILTER (WHERE b AND d) AS BIGINT) AS ambos
    FROM (SELECT CNPJ_CIA, DT_REFER, bool_or(b) AS b, bool_or(d) AS d FROM (
            SELECT DISTINCT CNPJ_CIA, DT_REFER, TRUE AS b, FALSE AS d FROM n1_bp
            UNION ALL SELECT DISTINCT CNPJ_CIA, DT_REFER, FALSE, TRUE FROM n1_dre) GROUP BY ALL)
)
SELECT 'so_bp' AS categoria, so_bp AS pares FROM parity UNION ALL SELECT 'so_dre', so_dre FROM parity UNION ALL SELECT 'ambos', ambos FROM parity
