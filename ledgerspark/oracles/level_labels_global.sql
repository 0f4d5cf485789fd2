-- level_labels_global: reference result stated in DuckDB SQL.
firsts AS (
    SELECT GRUPO_DFP_TRATADO, CD_CONTA, DS_CONTA, min(CNPJ_CIA || chr(1) || DT_REFER) AS first_seen
    FROM statement_lines GROUP BY ALL
),
global_lookup AS (
    SELECT GRUPO_DFP_TRATADO, CD_CONTA, DS_CONTA AS label FROM (
        SELECT *, row_number() OVER (PARTITION BY GRUPO_DFP_TRATADO, CD_CONTA ORDER BY first_seen DESC, DS_CONTA ASC NULLS LAST) AS r
        FROM firsts
    ) WHERE r = 1
)
SELECT c.GRUPO_DFP_TRATADO, c.CD_CONTA,
    (SELECT g.label FROM global_lookup g WHERE g.GRUPO_DFP_TRATADO = c.GRUPO_DFP_TRATADO AND len(string_split(c.CD_CONTA, '.')) >= 1
        AND g.CD_CONTA = array_to_string(string_split(c.CD_CONTA, '.')[1:1], '.')) AS DS_NIVEL_1,
    (SELECT g.label FROM global_lookup g WHERE g.GRUPO_DFP_TRATADO = c.GRUPO_DFP_TRATADO AND len(string_split(c.CD_CONTA, '.')) >= 2
        AND g.CD_CONTA = array_to_string(string_split(c.CD_CONTA, '.')[1:2], '.')) AS DS_NIVEL_2,
    (SELECT g.label FROM global_lookup g WHERE g.GRUPO_DFP_TRATADO = c.GRUPO_DFP_TRATADO AND len(string_split(c.CD_CONTA, '.')) >= 3
        AND g.CD_CONTA = array_to_string(string_split(c.CD_CONTA, '.')[1:3], '.')) AS DS_NIVEL_3,
    (SELECT g.label FROM global_lookup g WHERE g.GRUPO_DFP_TRATADO = c.GRUPO_DFP_TRATADO AND len(string_split(c.CD_CONTA, '.')) >= 4
        AND g.CD_CONTA = array_to_string(string_split(c.CD_CONTA, '.')[1:4], '.')) AS DS_NIVEL_4,
    (SELECT g.label FROM global_lookup g WHERE g.GRUPO_DFP_TRATADO = c.GRUPO_DFP_TRATADO AND len(string_split(c.CD_CONTA, '.')) >= 5
        AND g.CD_CONTA = array_to_string(string_split(c.CD_CONTA, '.')[1:5], '.')) AS DS_NIVEL_5
FROM (SELECT DISTINCT GRUPO_DFP_TRATADO, CD_CONTA FROM statement_lines) c
