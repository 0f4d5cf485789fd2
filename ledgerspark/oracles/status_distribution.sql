-- status_distribution: reference result stated in DuckDB SQL.
status_dist AS (SELECT tabela, STATUS_MATH, linhas, empresas_datas, round(100.0 * linhas / sum(linhas) OVER (PARTITION BY tabela), 2) AS pct_linhas FROM (SELECT 'n1_bp' AS tabela, STATUS_MATH, CAST(count(*) AS BIGINT) AS linhas,
    CAST(count(DISTINCT (CNPJ_CIA, DT_REFER)) AS BIGINT) AS empresas_datas FROM n1_bp GROUP BY ALL UNION ALL SELECT 'n1_dre' AS tabela, STATUS_MATH, CAST(count(*) AS BIGINT) AS linhas,
    CAST(count(DISTINCT (CNPJ_CIA, DT_REFER)) AS BIGINT) AS empresas_datas FROM n1_dre GROUP BY ALL UNION ALL SELECT 'n1_dfc' AS tabela, STATUS_MATH, CAST(count(*) AS BIGINT) AS linhas,
    CAST(count(DISTINCT (CNPJ_CIA, DT_REFER)) AS BIGINT) AS empresas_datas FROM n1_dfc GROUP BY ALL))
SELECT * FROM status_dist
