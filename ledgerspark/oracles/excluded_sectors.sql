-- excluded_sectors: reference result stated in DuckDB SQL.
SELECT SETOR_ATIV, CAST(count(*) AS BIGINT) AS empresas FROM company_registry
WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA' AND SIT_EMISSOR = 'FASE OPERACIONAL'
  AND (SETOR_ATIV LIKE '%Emp. Adm. Part%' OR SETOR_ATIV LIKE '%Banc%' OR SETOR_ATIV LIKE '%Segurad%'
       OR SETOR_ATIV LIKE '%Financeira%' OR SETOR_ATIV LIKE '%Securitiz%')
GROUP BY SETOR_ATIV
