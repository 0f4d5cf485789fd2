-- derive_periods: reference result stated in DuckDB SQL.
SELECT DT_REFER, DT_FIM_EXERC, CD_CONTA,
    r AS DT_REFER_TRATADO, CAST(year(r) AS INTEGER) AS DT_REFER_ANO,
    e AS DT_FIM_EXERC_TRATADO, CAST(year(e) AS INTEGER) AS DT_FIM_EXERC_ANO,
    CAST(length(replace(CD_CONTA, '.', '')) AS INTEGER) AS CD_CONTA_QTD_DIGITOS
FROM (
    SELECT DISTINCT DT_REFER, DT_FIM_EXERC, CD_CONTA,
        CASE WHEN regexp_matches(DT_REFER, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DT_REFER AS DATE) END AS r,
        CASE WHEN regexp_matches(DT_FIM_EXERC, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DT_FIM_EXERC AS DATE) END AS e
    FROM filing_lines
)
