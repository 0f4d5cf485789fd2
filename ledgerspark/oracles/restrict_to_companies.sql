-- restrict_to_companies: reference result stated in DuckDB SQL.
SELECT * FROM tagged
WHERE _origem_tabela IN ('dfp_cia_aberta_bpa_con', 'dfp_cia_aberta_bpp_con', 'dfp_cia_aberta_dre_con', 'dfp_cia_aberta_dra_con',
                         'dfp_cia_aberta_dmpl_con', 'dfp_cia_aberta_dfc_mi_con', 'dfp_cia_aberta_dva_con')
  AND CNPJ_CIA IN (SELECT CNPJ_CIA FROM registry_eligible)
