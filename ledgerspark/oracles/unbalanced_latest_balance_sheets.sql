-- unbalanced_latest_balance_sheets: reference result stated in DuckDB SQL.
SELECT CNPJ_CIA, DT_REFER, ativo_total, passivo_total, CAST(ativo_total - passivo_total AS DECIMAL(28,10)) AS diferenca
FROM (
    SELECT CNPJ_CIA, DT_REFER,
        CAST(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '1'), 0) AS DECIMAL(28,10)) AS ativo_total,
        CAST(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '2'), 0) AS DECIMAL(28,10)) AS passivo_total
    FROM eligible_lines WHERE _origem_tabela IN ('dfp_cia_aberta_bpa_con', 'dfp_cia_aberta_bpp_con')
    GROUP BY ALL
) WHERE abs(ativo_total - passivo_total) > 0.01
