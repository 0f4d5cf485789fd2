-- leaf_distribution: reference result stated in DuckDB SQL.
SELECT tabela, IS_LEAF, linhas, contas, round(100.0 * linhas / sum(linhas) OVER (PARTITION BY tabela), 2) AS pct_linhas FROM (SELECT 'n1_bp' AS tabela, IS_LEAF, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT CD_CONTA) AS BIGINT) AS contas FROM n1_bp GROUP BY ALL UNION ALL SELECT 'n1_dre' AS tabela, IS_LEAF, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT CD_CONTA) AS BIGINT) AS contas FROM n1_dre GROUP BY ALL UNION ALL SELECT 'n1_dfc' AS tabela, IS_LEAF, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT CD_CONTA) AS BIGINT) AS contas FROM n1_dfc GROUP BY ALL)
