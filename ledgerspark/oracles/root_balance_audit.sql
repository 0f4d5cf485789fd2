-- root_balance_audit: reference result stated in DuckDB SQL.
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
)
SELECT * FROM root_audit
