-- held_for_sale_cash: reference result stated in DuckDB SQL.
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
SELECT CAST(row_number() OVER (ORDER BY abs(diferenca) DESC, CNPJ_CIA, DT_REFER) AS INTEGER) AS posicao,
    CNPJ_CIA, DT_REFER, saldo_final_dfc, caixa_bp, aplicacoes_bp, diferenca
FROM reconciliation WHERE status = 'CPC31'
ORDER BY posicao LIMIT 10
