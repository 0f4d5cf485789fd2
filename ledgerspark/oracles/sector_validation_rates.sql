-- sector_validation_rates: reference result stated in DuckDB SQL.
SELECT SETOR_ATIV, demonstracao,
    CAST(count(*) FILTER (WHERE STATUS_MATH IN ('BALANCEADO', 'CONSISTENTE')) AS BIGINT) AS aprovados,
    CAST(count(*) FILTER (WHERE STATUS_MATH IS DISTINCT FROM 'SEM_DADOS') AS BIGINT) AS testaveis,
    CAST(COALESCE(100.0 * count(*) FILTER (WHERE STATUS_MATH IN ('BALANCEADO', 'CONSISTENTE'))
         / NULLIF(count(*) FILTER (WHERE STATUS_MATH IS DISTINCT FROM 'SEM_DADOS'), 0), 0) AS DOUBLE) AS pct_validacao
FROM (SELECT DISTINCT CNPJ_CIA, DT_REFER, VERSAO, SETOR_ATIV, 'BP' AS demonstracao, STATUS_MATH FROM n1_bp
      UNION ALL SELECT DISTINCT CNPJ_CIA, DT_REFER, VERSAO, SETOR_ATIV, 'DRE', STATUS_MATH FROM n1_dre
      UNION ALL SELECT DISTINCT CNPJ_CIA, DT_REFER, VERSAO, SETOR_ATIV, 'DFC', STATUS_MATH FROM n1_dfc)
GROUP BY ALL
