-- parent_child_audit: reference result stated in DuckDB SQL.
pc_audit AS (
    SELECT p.CNPJ_CIA, p.DT_REFER, p.CD_CONTA, p.valor_pai, c.soma_filhos, p.FLAG_RECONSTRUCAO,
        CASE WHEN abs(p.valor_pai - c.soma_filhos) <= 1000 THEN 'OK' ELSE 'DESBALANCEADO' END AS status
    FROM (SELECT CNPJ_CIA, DT_REFER, CD_CONTA, CAST(min(VL_CONTA_TRATADO) AS DECIMAL(28,10)) AS valor_pai,
                 bool_or(FLAG_RECONSTRUCAO) AS FLAG_RECONSTRUCAO, any_value(CD_CONTA_QTD_DIGITOS) AS digits
          FROM n1_dre GROUP BY CNPJ_CIA, DT_REFER, CD_CONTA) p
    JOIN (
        SELECT p2.CNPJ_CIA, p2.DT_REFER, p2.CD_CONTA, CAST(sum(COALESCE(ch.VL_CONTA_TRATADO, 0)) AS DECIMAL(28,10)) AS soma_filhos
        FROM (SELECT DISTINCT CNPJ_CIA, DT_REFER, CD_CONTA, CD_CONTA_QTD_DIGITOS FROM n1_dre) p2
        JOIN (SELECT DISTINCT * FROM n1_dre) ch ON ch.CNPJ_CIA = p2.CNPJ_CIA AND ch.DT_REFER = p2.DT_REFER
            AND starts_with(ch.CD_CONTA, p2.CD_CONTA || '.') AND ch.CD_CONTA_QTD_DIGITOS = p2.CD_CONTA_QTD_DIGITOS + 2
        GROUP BY ALL
    ) c ON c.CNPJ_CIA = p.CNPJ_CIA AND c.DT_REFER = p.DT_REFER AND c.CD_CONTA = p.CD_CONTA
)
SELECT * FROM pc_audit
