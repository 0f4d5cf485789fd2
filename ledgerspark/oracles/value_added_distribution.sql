-- value_added_distribution: reference result stated in DuckDB SQL.
accounts AS (
    SELECT CNPJ_CIA, DT_REFER, CD_CONTA, max(VL_CONTA_TRATADO) AS v
    FROM consolidated WHERE GRUPO_DFP_TRATADO = 'DVA' GROUP BY ALL
),
shares AS (
    PIVOT accounts ON CD_CONTA IN ('7.07', '7.08.01', '7.08.02', '7.08.03', '7.08.04') USING max(v) GROUP BY CNPJ_CIA, DT_REFER
),
parts AS (
    SELECT CNPJ_CIA, DT_REFER, "7.07" AS total, COALESCE("7.08.01", 0) AS a, COALESCE("7.08.02", 0) AS b,
        COALESCE("7.08.03", 0) AS c, COALESCE("7.08.04", 0) AS d
    FROM shares
)
SELECT CNPJ_CIA, DT_REFER, total AS valor_adicionado,
    CAST(a AS DECIMAL(28,10)) AS pessoal, CAST(b AS DECIMAL(28,10)) AS impostos,
    CAST(c AS DECIMAL(28,10)) AS terceiros, CAST(d AS DECIMAL(28,10)) AS socios,
    CAST(a AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS pct_pessoal,
    CAST(b AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS pct_impostos,
    CAST(c AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS pct_terceiros,
    CAST(d AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS pct_socios,
    CASE WHEN total IS NULL THEN 'SEM_DADOS' WHEN abs(a + b + c + d - total) < 2 THEN 'CONSISTENTE' ELSE 'INCONSISTENTE' END AS status
FROM parts
