-- restated_comparatives: reference result stated in DuckDB SQL.
prior_lines AS (
    SELECT *, CASE WHEN regexp_matches(VERSAO, '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(VERSAO) AS DECIMAL(38,0)) END AS _v,
        TRY_CAST(trim(VL_CONTA) AS DECIMAL(28,10)) AS amt
    FROM tagged
    WHERE _origem_tabela IN (SELECT 'dfp_cia_aberta_' || unnest(['bpa', 'bpp', 'dre', 'dra', 'dmpl', 'dfc_mi', 'dva']) || '_con')
      AND ORDEM_EXERC = 'PENÚLTIMO'
      AND (_origem_tabela <> 'dfp_cia_aberta_dmpl_con' OR COALESCE(COLUNA_DF ILIKE 'Patrim%nio%L%quido%Consolidado', FALSE))
      AND CNPJ_CIA IN (SELECT CNPJ_CIA FROM registry_eligible)
),
prior_amounts AS (
    SELECT *, CASE WHEN starts_with(CD_CONTA, '3.99') THEN amt
                   WHEN contains(upper(trim(ESCALA_MOEDA)), 'MIL') THEN CAST(CAST(trunc(amt) AS DECIMAL(28,10)) * 1000 AS DECIMAL(28,10))
                   ELSE amt END AS v
    FROM prior_lines
    QUALIFY _v = max(_v) OVER (PARTITION BY _origem_tabela, CNPJ_CIA, DT_REFER)
),
restated AS (
    SELECT _origem_tabela, CNPJ_CIA, DT_REFER, DT_FIM_EXERC, CD_CONTA, max(v) AS v
    FROM prior_amounts WHERE v IS DISTINCT FROM 0 GROUP BY ALL
),
original AS (
    SELECT _origem_tabela, CNPJ_CIA, DT_REFER AS DT_FIM_EXERC, CD_CONTA, max(VL_CONTA_TRATADO) AS v FROM eligible_lines GROUP BY ALL
),
compared AS (
    SELECT DISTINCT g._origem_tabela, g.CNPJ_CIA, g.DT_REFER, g.DT_FIM_EXERC, o.CD_CONTA
    FROM restated g JOIN original o USING (_origem_tabela, CNPJ_CIA, DT_FIM_EXERC)
    UNION
    SELECT _origem_tabela, CNPJ_CIA, DT_REFER, DT_FIM_EXERC, CD_CONTA
    FROM restated r SEMI JOIN original o USING (_origem_tabela, CNPJ_CIA, DT_FIM_EXERC)
)
SELECT c.*, CAST(COALESCE(o.v, 0) AS DECIMAL(28,10)) AS valor_original, CAST(COALESCE(r.v, 0) AS DECIMAL(28,10)) AS valor_reapresentado,
    CAST(COALESCE(r.v, 0) - COALESCE(o.v, 0) AS DECIMAL(28,10)) AS diferenca
FROM compared c
LEFT JOIN original o USING (_origem_tabela, CNPJ_CIA, DT_FIM_EXERC, CD_CONTA)
LEFT JOIN restated r USING (_origem_tabela, CNPJ_CIA, DT_REFER, DT_FIM_EXERC, CD_CONTA)
WHERE abs(COALESCE(r.v, 0) - COALESCE(o.v, 0)) > 1000
