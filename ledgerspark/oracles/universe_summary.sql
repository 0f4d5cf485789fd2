-- universe_summary: reference result stated in DuckDB SQL.
SELECT CAST(count(*) AS BIGINT) AS empresas,
    CAST(count(DISTINCT SETOR_ATIV) + max(CASE WHEN SETOR_ATIV IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS setores,
    CAST(count(DISTINCT UF) + max(CASE WHEN UF IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ufs,
    CAST(count(DISTINCT CONTROLE_ACIONARIO) + max(CASE WHEN CONTROLE_ACIONARIO IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS controles,
    CAST(count(DISTINCT CATEG_REG) + max(CASE WHEN CATEG_REG IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS categorias
FROM registry_eligible
