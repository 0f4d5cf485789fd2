-- category_distribution: reference result stated in DuckDB SQL.
cat_counts AS (
    SELECT dimensao, valor, CAST(count(*) AS BIGINT) AS empresas FROM (
        SELECT 'SETOR_ATIV' AS dimensao, SETOR_ATIV AS valor FROM registry_eligible
        UNION ALL SELECT 'UF', UF FROM registry_eligible
        UNION ALL SELECT 'CONTROLE_ACIONARIO', CONTROLE_ACIONARIO FROM registry_eligible
        UNION ALL SELECT 'CATEG_REG', CATEG_REG FROM registry_eligible) GROUP BY ALL
),
cat_pct AS (
    SELECT *, CAST(round_even(100.0 * empresas / (SELECT count(*) FROM registry_eligible), 1) AS DOUBLE) AS pct FROM cat_counts
)
SELECT dimensao, valor, empresas, pct FROM cat_pct
