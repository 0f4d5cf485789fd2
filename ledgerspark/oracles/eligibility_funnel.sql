-- eligibility_funnel: reference result stated in DuckDB SQL.
steps AS (
    SELECT 0 AS etapa, count(*) AS n FROM company_registry
    UNION ALL SELECT 1, count(*) FROM company_registry WHERE SIT = 'ATIVO'
    UNION ALL SELECT 2, count(*) FROM company_registry WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA'
    UNION ALL SELECT 3, count(*) FROM company_registry WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA' AND SIT_EMISSOR = 'FASE OPERACIONAL'
    UNION ALL SELECT 4, count(*) FROM company_registry WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA' AND SIT_EMISSOR = 'FASE OPERACIONAL'
        AND COALESCE(SETOR_ATIV NOT LIKE '%Emp. Adm. Part%', TRUE)
    UNION ALL SELECT 5, count(*) FROM company_registry WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA' AND SIT_EMISSOR = 'FASE OPERACIONAL'
        AND COALESCE(SETOR_ATIV NOT LIKE '%Emp. Adm. Part%' AND SETOR_ATIV NOT LIKE '%Banc%', TRUE)
    UNION ALL SELECT 6, count(*) FROM company_registry WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA' AND SIT_EMISSOR = 'FASE OPERACIONAL'
        AND COALESCE(SETOR_ATIV NOT LIKE '%Emp. Adm. Part%' AND SETOR_ATIV NOT LIKE '%Banc%' AND SETOR_ATIV NOT LIKE '%Segurad%', TRUE)
    UNION ALL SELECT 7, count(*) FROM company_registry WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA' AND SIT_EMISSOR = 'FASE OPERACIONAL'
        AND COALESCE(SETOR_ATIV NOT LIKE '%Emp. Adm. Part%' AND SETOR_ATIV NOT LIKE '%Banc%' AND SETOR_ATIV NOT LIKE '%Segurad%'
                     AND SETOR_ATIV NOT LIKE '%Financeira%', TRUE)
    UNION ALL SELECT 8, count(*) FROM registry_eligible_five
)
SELECT CAST(etapa AS INTEGER) AS etapa, CAST(n AS BIGINT) AS restantes,
    CAST(COALESCE(lag(n) OVER (ORDER BY etapa) - n, 0) AS BIGINT) AS excluidas,
    CAST(100.0 * n / first_value(n) OVER (ORDER BY etapa) AS DOUBLE) AS pct_inicial
FROM steps
