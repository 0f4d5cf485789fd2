-- ledger_file_status: reference result stated in DuckDB SQL.
SELECT arquivo_origem,
    CAST(count(*) AS BIGINT) AS eventos,
    first(nivel_log ORDER BY data_execucao DESC, log_id DESC) AS ultimo_nivel,
    max(data_execucao) AS ultima_execucao,
    bool_or(nivel_log = 'SUCCESS') AS concluido,
    bool_or(COALESCE(schema_drift_detectado, FALSE)) AS drift,
    CAST(COALESCE(sum(TRY_CAST(NULLIF(regexp_extract(mensagem, '^Carregadas ([0-9]+) linhas em ', 1), '') AS BIGINT)), 0) AS BIGINT) AS linhas
FROM load_log GROUP BY arquivo_origem
