-- verdict_summary: reference result stated in DuckDB SQL.
root_audit AS (
    SELECT CNPJ_CIA, DENOM_CIA, DT_REFER, ativo_total, passivo_total,
        CAST(ativo_total - passivo_total AS DECIMAL(28,10)) AS diferenca,
        CASE WHEN abs(ativo_total - passivo_total) <= 0.01 THEN 'OK' ELSE 'DESBALANCEADO' END AS status
    FROM (
        SELECT CNPJ_CIA, DENOM_CIA, DT_REFER,
            CAST(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '1'), 0) AS DECIMAL(28,10)) AS ativo_total,
            CAST(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '2'), 0) AS DECIMAL(28,10)) AS passivo_total
        FROM n1_bp GROUP BY ALL
    )
),
cash_audit AS (
    SELECT *, CASE WHEN fluxos = 0 AND variacao = 0 THEN 'ZERADO'
                   WHEN gap <= 1 THEN 'OK'
                   WHEN NOT reconstruido AND variacao <> 0 AND gap / abs(variacao) * 100 <= 1 THEN 'EFEITO_CAMBIAL'
                   ELSE 'DIVERGE' END AS status
    FROM (
        SELECT CNPJ_CIA, DENOM_CIA, DT_REFER, fluxos, variacao, CAST(abs(fluxos - variacao) AS DECIMAL(28,10)) AS gap, reconstruido
        FROM (
            SELECT CNPJ_CIA, DENOM_CIA, DT_REFER,
                CAST(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA IN ('6.01', '6.02', '6.03', '6.04')), 0) AS DECIMAL(28,10)) AS fluxos,
                CAST(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.05'), 0) AS DECIMAL(28,10)) AS variacao,
                bool_or(FLAG_RECONSTRUCAO) AS reconstruido
            FROM n1_dfc GROUP BY ALL
        )
    )
),
reconciliation AS (
    SELECT d.CNPJ_CIA, d.DT_REFER, d.s AS saldo_final_dfc, b.c1 AS caixa_bp, b.c2 AS aplicacoes_bp,
        CAST(d.s - b.c1 AS DECIMAL(28,10)) AS diferenca,
        CASE WHEN b.c1 IS NULL THEN 'SEM_BP'
             WHEN abs(d.s - b.c1) <= 1000 THEN 'IDENTICO'
             WHEN d.s > b.c1 AND d.s <= b.c1 + b.c2 + 1000 THEN 'CPC03'
             WHEN d.s < b.c1 - 1000 THEN 'CAIXA_RESTRITO'
             WHEN d.s > b.c1 + b.c2 + 1000 AND NOT d.rebuilt THEN 'CPC31'
             WHEN d.s > b.c1 + b.c2 + 1000 AND d.rebuilt THEN 'ERRO_RECONSTRUCAO'
             ELSE 'VERIFICAR' END AS status
    FROM (SELECT CNPJ_CIA, DT_REFER, CAST(sum(VL_CONTA_TRATADO) AS DECIMAL(28,10)) AS s, bool_or(FLAG_RECONSTRUCAO) AS rebuilt
          FROM n1_dfc WHERE CD_CONTA = '6.05.02' GROUP BY ALL) d
    LEFT JOIN (SELECT CNPJ_CIA, DT_REFER,
            CAST(sum(CASE WHEN CD_CONTA = '1.01.01' THEN VL_CONTA_TRATADO ELSE 0 END) AS DECIMAL(28,10)) AS c1,
            CAST(sum(CASE WHEN CD_CONTA = '1.01.02' THEN VL_CONTA_TRATADO ELSE 0 END) AS DECIMAL(28,10)) AS c2
          FROM n1_bp WHERE CD_CONTA IN ('1.01.01', '1.01.02') GROUP BY ALL) b
      ON b.CNPJ_CIA = d.CNPJ_CIA AND b.DT_REFER = d.DT_REFER
)
SELECT auditoria, status, quantidade, round(100.0 * quantidade / sum(quantidade) OVER (PARTITION BY auditoria), 2) AS pct FROM (
    SELECT 'balanco_raiz' AS auditoria, status, CAST(count(*) AS BIGINT) AS quantidade FROM root_audit GROUP BY ALL
    UNION ALL SELECT 'fluxo_caixa', status, CAST(count(*) AS BIGINT) FROM cash_audit GROUP BY ALL
    UNION ALL SELECT 'caixa', status, CAST(count(*) AS BIGINT) FROM reconciliation GROUP BY ALL)
