-- cashflow_identity_audit: reference result stated in DuckDB SQL.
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
)
SELECT * FROM cash_audit
