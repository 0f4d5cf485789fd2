-- rebuild_parents_compat: reference result stated in DuckDB SQL.
bp AS (SELECT * FROM consolidated WHERE GRUPO_DFP_TRATADO = 'BP'),
direct_sums AS (
    SELECT p.CNPJ_CIA, p.DT_REFER, p.VERSAO, p.CD_CONTA, sum(COALESCE(c.VL_CONTA_TRATADO, 0)) AS s
    FROM (SELECT DISTINCT CNPJ_CIA, DT_REFER, VERSAO, CD_CONTA FROM bp) p
    JOIN bp c ON c.IS_LEAF AND c.CNPJ_CIA = p.CNPJ_CIA AND c.DT_REFER = p.DT_REFER AND c.VERSAO = p.VERSAO
        AND starts_with(c.CD_CONTA, p.CD_CONTA || '.') AND len(string_split(c.CD_CONTA, '.')) = len(string_split(p.CD_CONTA, '.')) + 1
    GROUP BY ALL
),
off_codes AS (
    SELECT DISTINCT b.CD_CONTA FROM bp b
    JOIN direct_sums d ON d.CNPJ_CIA = b.CNPJ_CIA AND d.DT_REFER = b.DT_REFER AND d.VERSAO = b.VERSAO AND d.CD_CONTA = b.CD_CONTA
    WHERE abs(b.VL_CONTA_TRATADO - d.s) > 1
)
SELECT b.CNPJ_CIA, b.DT_REFER, b.VERSAO, b.CD_CONTA, b.IS_LEAF,
    CAST(CASE WHEN o.CD_CONTA IS NOT NULL THEN d.s ELSE b.VL_CONTA_TRATADO END AS DECIMAL(28,10)) AS VL_CONTA_TRATADO,
    o.CD_CONTA IS NOT NULL AS FLAG_RECONSTRUCAO
FROM bp b
LEFT JOIN direct_sums d ON d.CNPJ_CIA = b.CNPJ_CIA AND d.DT_REFER = b.DT_REFER AND d.VERSAO = b.VERSAO AND d.CD_CONTA = b.CD_CONTA
LEFT JOIN off_codes o ON o.CD_CONTA = b.CD_CONTA
