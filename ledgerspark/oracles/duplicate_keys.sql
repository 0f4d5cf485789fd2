-- duplicate_keys: reference result stated in DuckDB SQL.
dups AS (SELECT 'n1_bp' AS tabela, CNPJ_CIA, DENOM_CIA, DT_REFER, CD_CONTA, DS_CONTA, CAST(count(*) AS BIGINT) AS linhas
    FROM n1_bp GROUP BY ALL HAVING count(*) > 1 UNION ALL SELECT 'n1_dre' AS tabela, CNPJ_CIA, DENOM_CIA, DT_REFER, CD_CONTA, DS_CONTA, CAST(count(*) AS BIGINT) AS linhas
    FROM n1_dre GROUP BY ALL HAVING count(*) > 1 UNION ALL SELECT 'n1_dfc' AS tabela, CNPJ_CIA, DENOM_CIA, DT_REFER, CD_CONTA, DS_CONTA, CAST(count(*) AS BIGINT) AS linhas
    FROM n1_dfc GROUP BY ALL HAVING count(*) > 1)
SELECT * FROM dups
