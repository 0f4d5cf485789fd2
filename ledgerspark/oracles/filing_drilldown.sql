-- filing_drilldown: reference result stated in DuckDB SQL.
SELECT CD_CONTA, DS_CONTA, CAST(round(VL_CONTA_TRATADO, 2) AS DECIMAL(28,2)) AS valor, FLAG_RECONSTRUCAO
FROM n1_dfc WHERE CNPJ_CIA = '09.999.901/0001-04' AND DT_REFER_TRATADO = DATE '2010-12-31'
  AND CD_CONTA IN ('6.01', '6.02', '6.03', '6.04', '6.05', '6.05.01', '6.05.02')
