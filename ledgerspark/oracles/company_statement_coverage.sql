-- company_statement_coverage: reference result stated in DuckDB SQL.
SELECT CNPJ_CIA,
    CAST(count(DISTINCT y) FILTER (WHERE s = 'BP') AS BIGINT) AS anos_bp,
    CAST(count(DISTINCT y) FILTER (WHERE s = 'DRE') AS BIGINT) AS anos_dre,
    CAST(count(DISTINCT y) FILTER (WHERE s = 'DFC') AS BIGINT) AS anos_dfc,
    CAST(min(y) AS INTEGER) AS primeiro_ano, CAST(max(y) AS INTEGER) AS ultimo_ano
FROM (SELECT CNPJ_CIA, 'BP' AS s, DT_REFER_ANO AS y FROM n1_bp UNION ALL SELECT CNPJ_CIA, 'DRE', DT_REFER_ANO FROM n1_dre
      UNION ALL SELECT CNPJ_CIA, 'DFC', DT_REFER_ANO FROM n1_dfc)
GROUP BY CNPJ_CIA
