-- pending_archives: reference result stated in DuckDB SQL.
SELECT p.arquivo_origem,
    CASE WHEN starts_with(lower(p.file_name), 'itr_') THEN 'ITR' WHEN starts_with(lower(p.file_name), 'fre_') THEN 'FRE'
         WHEN starts_with(lower(p.file_name), 'cad_') THEN 'CAD' WHEN starts_with(lower(p.file_name), 'dfp_') THEN 'DFP' END AS dataset,
    CAST(COALESCE(TRY_CAST(NULLIF(regexp_extract(p.file_name, '_([0-9]{4})\.zip$', 1), '') AS INTEGER), 0) AS INTEGER) AS ano_referencia,
    p.arquivo_origem NOT IN (SELECT arquivo_origem FROM load_log WHERE nivel_log = 'SUCCESS') AS pending
FROM (SELECT DISTINCT lote || '/' || file_name AS arquivo_origem, file_name FROM landing_archives) p
