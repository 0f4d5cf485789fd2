-- flag_distribution: reference result stated in DuckDB SQL.
SELECT tabela, FLAG_RECONSTRUCAO, FLAG_NORMALIZACAO, linhas, round(100.0 * linhas / sum(linhas) OVER (PARTITION BY tabela), 2) AS pct_linhas FROM (SELECT 'n1_bp' AS tabela, FLAG_RECONSTRUCAO, FLAG_NORMALIZACAO, CAST(count(*) AS BIGINT) AS linhas FROM n1_bp GROUP BY ALL UNION ALL SELECT 'n1_dre' AS tabela, FLAG_RECONSTRUCAO, FLAG_NORMALIZACAO, CAST(count(*) AS BIGINT) AS linhas FROM n1_dre GROUP BY ALL UNION ALL SELECT 'n1_dfc' AS tabela, FLAG_RECONSTRUCAO, FLAG_NORMALIZACAO, CAST(count(*) AS BIGINT) AS linhas FROM n1_dfc GROUP BY ALL)
