-- cashflow_status_compat: reference result stated in DuckDB SQL.
SELECT CNPJ_CIA, DT_REFER, VERSAO,
    CASE WHEN count(*) FILTER (WHERE CD_CONTA = '6.01') = 0 OR count(*) FILTER (WHERE CD_CONTA = '6.02') = 0
           OR count(*) FILTER (WHERE CD_CONTA = '6.03') = 0 OR count(*) FILTER (WHERE CD_CONTA = '6.05') = 0 THEN 'SEM_DADOS'
         WHEN abs(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.01'), 0)
                + COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.02'), 0)
                + COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.03'), 0)
                - COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.05'), 0)) < 2 THEN 'CONSISTENTE'
         ELSE 'INCONSISTENTE' END AS STATUS_MATH
FROM consolidated WHERE GRUPO_DFP_TRATADO = 'DFC' GROUP BY ALL
