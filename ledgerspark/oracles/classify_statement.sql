-- classify_statement: reference result stated in DuckDB SQL.
SELECT GRUPO_DFP,
    CASE WHEN contains(upper(trim(GRUPO_DFP)), 'BALANÇO PATRIMONIAL') THEN 'BP'
         WHEN contains(upper(trim(GRUPO_DFP)), 'MUTAÇÕES DO PATRIMÔNIO') THEN 'DMPL'
         WHEN contains(upper(trim(GRUPO_DFP)), 'RESULTADO ABRANGENTE') THEN 'DRA'
         WHEN contains(upper(trim(GRUPO_DFP)), 'VALOR ADICIONADO') THEN 'DVA'
         WHEN contains(upper(trim(GRUPO_DFP)), 'FLUXO DE CAIXA') THEN 'DFC'
         WHEN contains(upper(trim(GRUPO_DFP)), 'DEMONSTRAÇÃO DO RESULTADO') THEN 'DRE'
         ELSE 'VALIDAR' END AS GRUPO_DFP_TRATADO
FROM (SELECT DISTINCT GRUPO_DFP FROM filing_lines)
