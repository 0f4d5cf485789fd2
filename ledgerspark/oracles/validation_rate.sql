-- validation_rate: reference result stated in DuckDB SQL.
SELECT demonstracao,
    CAST(count(*) FILTER (WHERE STATUS_MATH IN ('BALANCEADO', 'CONSISTENTE')) AS BIGINT) AS aprovados,
    CAST(count(*) FILTER (WHERE STATUS_MATH IS DISTINCT FROM 'SEM_DADOS') AS BIGINT) AS testaveis,
    CAST(COALESCE(100.0 * count(*) FILTER (WHERE STATUS_MATH IN ('BALANCEADO', 'CONSISTENTE'))
         / NULLIF(count(*) FILTER (WHERE STATUS_MATH IS DISTINCT FROM 'SEM_DADOS'), 0), 0) AS DOUBLE) AS pct_validacao
FROM (SELECT 'BP' AS demonstracao, STATUS_MATH FROM bp_status UNION ALL SELECT 'DRE', STATUS_MATH FROM dre_status
      UNION ALL SELECT 'DFC', STATUS_MATH FROM dfc_status)
GROUP BY demonstracao
