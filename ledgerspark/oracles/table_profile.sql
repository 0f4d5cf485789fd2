-- table_profile: reference result stated in DuckDB SQL.
SELECT 'n1_bp' AS tabela, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT CNPJ_CIA) AS BIGINT) AS empresas,
    CAST(count(DISTINCT DT_REFER) AS BIGINT) AS datas, CAST(count(DISTINCT CD_CONTA) AS BIGINT) AS contas,
    min(DT_REFER_TRATADO) AS primeira_data, max(DT_REFER_TRATADO) AS ultima_data,
    CAST(count(*) FILTER (WHERE VL_CONTA_TRATADO IS NULL) AS BIGINT) AS valores_nulos FROM n1_bp UNION ALL SELECT 'n1_dre' AS tabela, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT CNPJ_CIA) AS BIGINT) AS empresas,
    CAST(count(DISTINCT DT_REFER) AS BIGINT) AS datas, CAST(count(DISTINCT CD_CONTA) AS BIGINT) AS contas,
    min(DT_REFER_TRATADO) AS primeira_data, max(DT_REFER_TRATADO) AS ultima_data,
    CAST(count(*) FILTER (WHERE VL_CONTA_TRATADO IS NULL) AS BIGINT) AS valores_nulos FROM n1_dre UNION ALL SELECT 'n1_dfc' AS tabela, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT CNPJ_CIA) AS BIGINT) AS empresas,
    CAST(count(DISTINCT DT_REFER) AS BIGINT) AS datas, CAST(count(DISTINCT CD_CONTA) AS BIGINT) AS contas,
    min(DT_REFER_TRATADO) AS primeira_data, max(DT_REFER_TRATADO) AS ultima_data,
    CAST(count(*) FILTER (WHERE VL_CONTA_TRATADO IS NULL) AS BIGINT) AS valores_nulos FROM n1_dfc
