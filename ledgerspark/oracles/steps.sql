-- Shared steps of the statement queries, as DuckDB common table expressions.
-- Each query file starts with WITH and lists these before its own steps.
registry_eligible AS (
    SELECT * FROM company_registry
    WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA' AND SIT_EMISSOR = 'FASE OPERACIONAL'
      AND COALESCE(SETOR_ATIV NOT LIKE '%Emp. Adm. Part%' AND SETOR_ATIV NOT LIKE '%Banc%' AND SETOR_ATIV NOT LIKE '%Segurad%' AND SETOR_ATIV NOT LIKE '%Financeira%' AND SETOR_ATIV NOT LIKE '%Securitiz%' AND SETOR_ATIV NOT LIKE '%Adm.%Imóv%', TRUE)
),
registry_eligible_five AS (
    SELECT * FROM company_registry
    WHERE SIT = 'ATIVO' AND TP_MERC = 'BOLSA' AND SIT_EMISSOR = 'FASE OPERACIONAL'
      AND COALESCE(SETOR_ATIV NOT LIKE '%Emp. Adm. Part%' AND SETOR_ATIV NOT LIKE '%Banc%' AND SETOR_ATIV NOT LIKE '%Segurad%' AND SETOR_ATIV NOT LIKE '%Financeira%' AND SETOR_ATIV NOT LIKE '%Securitiz%', TRUE)
),
dimension AS (
    SELECT CNPJ_CIA, min(SETOR_ATIV) AS SETOR_ATIV FROM registry_eligible GROUP BY CNPJ_CIA
),
tagged AS (
    SELECT *, regexp_replace(regexp_replace(lower(arquivo_membro), '\.csv$', ''), '_[0-9]{4}$', '') AS _origem_tabela
    FROM filing_lines
),
current_lines AS (
    SELECT * FROM tagged
    WHERE _origem_tabela IN ('dfp_cia_aberta_bpa_con', 'dfp_cia_aberta_bpp_con', 'dfp_cia_aberta_dre_con', 'dfp_cia_aberta_dra_con', 'dfp_cia_aberta_dmpl_con', 'dfp_cia_aberta_dfc_mi_con', 'dfp_cia_aberta_dva_con')
      AND ORDEM_EXERC = 'ÚLTIMO'
      AND (_origem_tabela <> 'dfp_cia_aberta_dmpl_con' OR COALESCE(COLUNA_DF ILIKE 'Patrim%nio%L%quido%Consolidado', FALSE))
),
versioned AS (
    SELECT *, CASE WHEN regexp_matches(VERSAO, '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(VERSAO) AS DECIMAL(38,0)) END AS _v
    FROM current_lines
),
latest AS (
    SELECT * EXCLUDE (_v, _best) FROM (
        SELECT *, max(_v) OVER (PARTITION BY _origem_tabela, CNPJ_CIA, DT_REFER) AS _best FROM versioned
    ) WHERE _v = _best
),
latest_text AS (
    SELECT * EXCLUDE (_v, _best) FROM (
        SELECT *, VERSAO AS _v, max(VERSAO) OVER (PARTITION BY _origem_tabela, CNPJ_CIA, DT_REFER) AS _best FROM current_lines
    ) WHERE _v = _best
),
normalized AS (
    SELECT * EXCLUDE (_amt) FROM (
        SELECT *, CASE WHEN starts_with(CD_CONTA, '3.99') THEN _amt
                       WHEN contains(upper(trim(ESCALA_MOEDA)), 'MIL') THEN CAST(CAST(trunc(_amt) AS DECIMAL(28,10)) * 1000 AS DECIMAL(28,10))
                       ELSE _amt END AS VL_CONTA_TRATADO
        FROM (SELECT *, TRY_CAST(trim(VL_CONTA) AS DECIMAL(28,10)) AS _amt FROM latest)
    ) WHERE VL_CONTA_TRATADO IS DISTINCT FROM 0
),
eligible_lines AS (
    SELECT * FROM normalized WHERE CNPJ_CIA IN (SELECT CNPJ_CIA FROM registry_eligible)
),
typed AS (
    SELECT *,
        CASE WHEN contains(upper(trim(GRUPO_DFP)), 'BALANÇO PATRIMONIAL') THEN 'BP'
             WHEN contains(upper(trim(GRUPO_DFP)), 'MUTAÇÕES DO PATRIMÔNIO') THEN 'DMPL'
             WHEN contains(upper(trim(GRUPO_DFP)), 'RESULTADO ABRANGENTE') THEN 'DRA'
             WHEN contains(upper(trim(GRUPO_DFP)), 'VALOR ADICIONADO') THEN 'DVA'
             WHEN contains(upper(trim(GRUPO_DFP)), 'FLUXO DE CAIXA') THEN 'DFC'
             WHEN contains(upper(trim(GRUPO_DFP)), 'DEMONSTRAÇÃO DO RESULTADO') THEN 'DRE'
             ELSE 'VALIDAR' END AS GRUPO_DFP_TRATADO,
        CASE WHEN regexp_matches(DT_REFER, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DT_REFER AS DATE) END AS DT_REFER_TRATADO,
        CASE WHEN regexp_matches(DT_FIM_EXERC, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DT_FIM_EXERC AS DATE) END AS DT_FIM_EXERC_TRATADO,
        CAST(length(replace(CD_CONTA, '.', '')) AS INTEGER) AS CD_CONTA_QTD_DIGITOS
    FROM eligible_lines
),
consolidated AS (
    SELECT t.*,
        CAST(year(t.DT_REFER_TRATADO) AS INTEGER) AS DT_REFER_ANO,
        CAST(year(t.DT_FIM_EXERC_TRATADO) AS INTEGER) AS DT_FIM_EXERC_ANO,
        NOT EXISTS (
            SELECT 1 FROM typed d
            WHERE d.CNPJ_CIA = t.CNPJ_CIA AND d.DT_REFER = t.DT_REFER AND d.VERSAO = t.VERSAO
              AND starts_with(d.CD_CONTA, t.CD_CONTA || '.')
        ) AS IS_LEAF
    FROM typed t
),
label_map (stmt, reported, canonical) AS (
    VALUES
        ('BP', 'Ativo Total', 'ATIVO TOTAL'),
        ('BP', 'Ativo Circulante', 'ATIVO CIRCULANTE'),
        ('BP', 'Ativo Não Circulante', 'ATIVO NÃO CIRCULANTE'),
        ('BP', 'Realizável a Longo Prazo', 'REALIZÁVEL A LONGO PRAZO'),
        ('BP', 'Investimentos', 'INVESTIMENTOS'),
        ('BP', 'Imobilizado', 'IMOBILIZADO'),
        ('BP', 'Intangível', 'INTANGÍVEL'),
        ('BP', 'Passivo Total', 'PASSIVO TOTAL'),
        ('BP', 'Passivo Circulante', 'PASSIVO CIRCULANTE'),
        ('BP', 'Passivo Não Circulante', 'PASSIVO NÃO CIRCULANTE'),
        ('BP', 'Patrimônio Líquido Consolidado', 'PATRIMÔNIO LÍQUIDO'),
        ('BP', 'Patrimônio Líquido', 'PATRIMÔNIO LÍQUIDO'),
        ('BP', 'Capital Social Realizado', 'CAPITAL SOCIAL REALIZADO'),
        ('BP', 'Reservas de Capital', 'RESERVAS DE CAPITAL'),
        ('BP', 'Reservas de Lucros', 'RESERVAS DE LUCROS'),
        ('BP', 'Lucros/Prejuízos Acumulados', 'LUCROS/PREJUÍZOS ACUMULADOS'),
        ('BP', 'Outros Resultados Abrangentes', 'OUTROS RESULTADOS ABRANGENTES'),
        ('DRE', 'Receita de Venda de Bens e/ou Serviços', 'RECEITA LÍQUIDA'),
        ('DRE', 'Receita Bruta', 'RECEITA LÍQUIDA'),
        ('DRE', 'Receita Líquida', 'RECEITA LÍQUIDA'),
        ('DRE', 'Custo dos Bens e/ou Serviços Vendidos', 'CUSTO DAS VENDAS'),
        ('DRE', 'Custo das Mercadorias Vendidas', 'CUSTO DAS VENDAS'),
        ('DRE', 'Resultado Bruto', 'LUCRO BRUTO'),
        ('DRE', 'Lucro Bruto', 'LUCRO BRUTO'),
        ('DRE', 'Despesas com Vendas', 'DESPESAS DE VENDAS'),
        ('DRE', 'Despesas Gerais e Administrativas', 'DESPESAS G&A'),
        ('DRE', 'Outras Receitas e Despesas Operacionais', 'OUTRAS RECEITAS/DESPESAS OPERACIONAIS'),
        ('DRE', 'Resultado Antes do Resultado Financeiro e dos Tributos', 'EBIT'),
        ('DRE', 'Resultado Financeiro', 'RESULTADO FINANCEIRO'),
        ('DRE', 'Receitas Financeiras', 'RECEITAS FINANCEIRAS'),
        ('DRE', 'Despesas Financeiras', 'DESPESAS FINANCEIRAS'),
        ('DRE', 'Resultado Antes dos Tributos sobre o Lucro', 'RESULTADO ANTES IR/CS'),
        ('DRE', 'Imposto de Renda e Contribuição Social sobre o Lucro', 'IR E CSLL'),
        ('DRE', 'Resultado Líquido das Operações Continuadas', 'LUCRO OPERAÇÕES CONTINUADAS'),
        ('DRE', 'Resultado Líquido de Operações Descontinuadas', 'RESULTADO OPERAÇÕES DESCONTINUADAS'),
        ('DRE', 'Lucro/Prejuízo Consolidado do Período', 'LUCRO LÍQUIDO'),
        ('DRE', 'Lucro/Prejuízo do Período', 'LUCRO LÍQUIDO'),
        ('DRE', 'Atribuído a Sócios da Empresa Controladora', 'LUCRO LÍQUIDO CONTROLADORA'),
        ('DRE', 'Atribuído a Sócios Não Controladores', 'LUCRO LÍQUIDO NÃO CONTROLADORES'),
        ('DFC', 'Caixa Líquido Atividades Operacionais', 'FCO - FLUXO DE CAIXA OPERACIONAL'),
        ('DFC', 'Caixa Gerado nas Operações', 'FCO - FLUXO DE CAIXA OPERACIONAL'),
        ('DFC', 'Caixa Líquido Atividades de Investimento', 'FCI - FLUXO DE CAIXA DE INVESTIMENTO'),
        ('DFC', 'Caixa Líquido Atividades de Financiamento', 'FCF - FLUXO DE CAIXA DE FINANCIAMENTO'),
        ('DFC', 'Variação Cambial sobre Caixa e Equivalentes', 'VARIAÇÃO CAMBIAL SOBRE CAIXA'),
        ('DFC', 'Aumento (Redução) de Caixa e Equivalentes', 'VARIAÇÃO LÍQUIDA DE CAIXA'),
        ('DFC', 'Variação Líquida de Caixa e Equivalentes', 'VARIAÇÃO LÍQUIDA DE CAIXA'),
        ('DFC', 'Caixa e Equivalentes Caixa Início do Período', 'SALDO INICIAL DE CAIXA'),
        ('DFC', 'Caixa e Equivalentes Caixa Final do Período', 'SALDO FINAL DE CAIXA')
),
statement_lines AS (
    SELECT c.* EXCLUDE (DS_CONTA), s.SETOR_ATIV,
        c.DS_CONTA AS DS_CONTA_REPORTADA,
        COALESCE(m.canonical, c.DS_CONTA) AS DS_CONTA,
        COALESCE(m.canonical, c.DS_CONTA) IS DISTINCT FROM c.DS_CONTA AS FLAG_NORMALIZACAO
    FROM consolidated c
    JOIN dimension s ON s.CNPJ_CIA = c.CNPJ_CIA
    LEFT JOIN label_map m ON m.stmt = c.GRUPO_DFP_TRATADO AND m.reported = c.DS_CONTA
    WHERE c.GRUPO_DFP_TRATADO IN ('BP', 'DRE', 'DFC')
),
filing_labels AS (
    SELECT GRUPO_DFP_TRATADO, CNPJ_CIA, DT_REFER, VERSAO, CD_CONTA, min(DS_CONTA) AS label
    FROM statement_lines GROUP BY ALL
),
leveled AS (
    SELECT l.*,
        (SELECT f.label FROM filing_labels f WHERE f.GRUPO_DFP_TRATADO = l.GRUPO_DFP_TRATADO AND f.CNPJ_CIA = l.CNPJ_CIA
            AND f.DT_REFER = l.DT_REFER AND f.VERSAO = l.VERSAO AND len(string_split(l.CD_CONTA, '.')) >= 1
            AND f.CD_CONTA = array_to_string(string_split(l.CD_CONTA, '.')[1:1], '.')) AS DS_NIVEL_1,
        (SELECT f.label FROM filing_labels f WHERE f.GRUPO_DFP_TRATADO = l.GRUPO_DFP_TRATADO AND f.CNPJ_CIA = l.CNPJ_CIA
            AND f.DT_REFER = l.DT_REFER AND f.VERSAO = l.VERSAO AND len(string_split(l.CD_CONTA, '.')) >= 2
            AND f.CD_CONTA = array_to_string(string_split(l.CD_CONTA, '.')[1:2], '.')) AS DS_NIVEL_2,
        (SELECT f.label FROM filing_labels f WHERE f.GRUPO_DFP_TRATADO = l.GRUPO_DFP_TRATADO AND f.CNPJ_CIA = l.CNPJ_CIA
            AND f.DT_REFER = l.DT_REFER AND f.VERSAO = l.VERSAO AND len(string_split(l.CD_CONTA, '.')) >= 3
            AND f.CD_CONTA = array_to_string(string_split(l.CD_CONTA, '.')[1:3], '.')) AS DS_NIVEL_3,
        (SELECT f.label FROM filing_labels f WHERE f.GRUPO_DFP_TRATADO = l.GRUPO_DFP_TRATADO AND f.CNPJ_CIA = l.CNPJ_CIA
            AND f.DT_REFER = l.DT_REFER AND f.VERSAO = l.VERSAO AND len(string_split(l.CD_CONTA, '.')) >= 4
            AND f.CD_CONTA = array_to_string(string_split(l.CD_CONTA, '.')[1:4], '.')) AS DS_NIVEL_4,
        (SELECT f.label FROM filing_labels f WHERE f.GRUPO_DFP_TRATADO = l.GRUPO_DFP_TRATADO AND f.CNPJ_CIA = l.CNPJ_CIA
            AND f.DT_REFER = l.DT_REFER AND f.VERSAO = l.VERSAO AND len(string_split(l.CD_CONTA, '.')) >= 5
            AND f.CD_CONTA = array_to_string(string_split(l.CD_CONTA, '.')[1:5], '.')) AS DS_NIVEL_5
    FROM statement_lines l
),
bp_sums AS (
    SELECT p.CNPJ_CIA, p.DT_REFER, p.VERSAO, p.CD_CONTA,
        sum(COALESCE(c.VL_CONTA_TRATADO, 0)) AS s
    FROM (SELECT DISTINCT CNPJ_CIA, DT_REFER, VERSAO, CD_CONTA FROM consolidated WHERE GRUPO_DFP_TRATADO = 'BP' AND NOT IS_LEAF) p
    JOIN consolidated c ON c.GRUPO_DFP_TRATADO = 'BP' AND c.IS_LEAF AND c.CNPJ_CIA = p.CNPJ_CIA AND c.DT_REFER = p.DT_REFER
        AND c.VERSAO = p.VERSAO AND starts_with(c.CD_CONTA, p.CD_CONTA || '.')
    GROUP BY ALL
),
bp_rebuilt AS (
    SELECT c.* EXCLUDE (VL_CONTA_TRATADO),
        CAST(CASE WHEN chg THEN _s ELSE VL_CONTA_TRATADO END AS DECIMAL(28,10)) AS VL_CONTA_TRATADO,
        chg AS FLAG_RECONSTRUCAO
    FROM (
        SELECT c.*, b.s AS _s, COALESCE(NOT c.IS_LEAF AND b.s IS NOT NULL
                    AND (c.VL_CONTA_TRATADO IS NULL OR abs(c.VL_CONTA_TRATADO - b.s) > 1), FALSE) AS chg
        FROM consolidated c
        LEFT JOIN bp_sums b ON b.CNPJ_CIA = c.CNPJ_CIA AND b.DT_REFER = c.DT_REFER AND b.VERSAO = c.VERSAO AND b.CD_CONTA = c.CD_CONTA
        WHERE c.GRUPO_DFP_TRATADO = 'BP'
    ) c
),
bp_status AS (
    SELECT CNPJ_CIA, DT_REFER, VERSAO,
        CASE WHEN count(*) FILTER (WHERE len(string_split(CD_CONTA, '.')) = 2 AND starts_with(CD_CONTA, '1.')) = 0
               OR count(*) FILTER (WHERE len(string_split(CD_CONTA, '.')) = 2 AND starts_with(CD_CONTA, '2.')) = 0 THEN 'SEM_DADOS'
             WHEN abs(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE len(string_split(CD_CONTA, '.')) = 2 AND starts_with(CD_CONTA, '1.')), 0)
                    - COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE len(string_split(CD_CONTA, '.')) = 2 AND starts_with(CD_CONTA, '2.')), 0)) < 2
               THEN 'BALANCEADO'
             ELSE 'DESEQUILIBRADO' END AS STATUS_MATH
    FROM bp_rebuilt GROUP BY ALL
),
dre_status AS (
    SELECT CNPJ_CIA, DT_REFER, VERSAO,
        CASE WHEN count(*) FILTER (WHERE CD_CONTA = '3.01') = 0 OR count(*) FILTER (WHERE CD_CONTA = '3.02') = 0
               OR count(*) FILTER (WHERE CD_CONTA = '3.03') = 0 THEN 'SEM_DADOS'
             WHEN abs(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '3.01'), 0)
                    + COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '3.02'), 0)
                    - COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '3.03'), 0)) < 2 THEN 'CONSISTENTE'
             ELSE 'INCONSISTENTE' END AS STATUS_MATH
    FROM consolidated WHERE GRUPO_DFP_TRATADO = 'DRE' GROUP BY ALL
),
dfc_status AS (
    SELECT CNPJ_CIA, DT_REFER, VERSAO,
        CASE WHEN count(*) FILTER (WHERE CD_CONTA = '6.01') = 0 OR count(*) FILTER (WHERE CD_CONTA = '6.02') = 0
               OR count(*) FILTER (WHERE CD_CONTA = '6.03') = 0 OR count(*) FILTER (WHERE CD_CONTA = '6.05') = 0 THEN 'SEM_DADOS'
             WHEN abs(COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.01'), 0)
                    + COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.02'), 0)
                    + COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.03'), 0)
                    + COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.04'), 0)
                    - COALESCE(sum(VL_CONTA_TRATADO) FILTER (WHERE CD_CONTA = '6.05'), 0)) < 2 THEN 'CONSISTENTE'
             ELSE 'INCONSISTENTE' END AS STATUS_MATH
    FROM consolidated WHERE GRUPO_DFP_TRATADO = 'DFC' GROUP BY ALL
),
curated AS (
    SELECT l.CNPJ_CIA, l.SETOR_ATIV, l.DT_REFER, l.DT_REFER_TRATADO, l.DT_REFER_ANO, l.VERSAO, l.DENOM_CIA, l.CD_CVM,
        l.GRUPO_DFP_TRATADO, l.DT_FIM_EXERC_TRATADO, l.DT_FIM_EXERC_ANO, l.CD_CONTA, l.CD_CONTA_QTD_DIGITOS,
        l.DS_CONTA, l.DS_CONTA_REPORTADA, l.FLAG_NORMALIZACAO,
        COALESCE(NOT l.IS_LEAF AND b._has AND (l.VL_CONTA_TRATADO IS NULL OR abs(l.VL_CONTA_TRATADO - b.s) > 1), FALSE) AS FLAG_RECONSTRUCAO,
        COALESCE(bs.STATUS_MATH, ds.STATUS_MATH, fs.STATUS_MATH) AS STATUS_MATH,
        l.CD_CONTA || ' - ' || l.DS_CONTA AS CONTA_NOME_COMPLETO,
        CAST(CASE WHEN COALESCE(NOT l.IS_LEAF AND b._has AND (l.VL_CONTA_TRATADO IS NULL OR abs(l.VL_CONTA_TRATADO - b.s) > 1), FALSE)
                  THEN b.s ELSE l.VL_CONTA_TRATADO END AS DECIMAL(28,10)) AS VL_CONTA_TRATADO,
        l.ST_CONTA_FIXA,
        CASE WHEN l.GRUPO_DFP_TRATADO = 'BP' THEN NULL ELSE l.ST_CONTA_FIXA END AS ST_CONTA_FIXA_REPORTADA,
        l.IS_LEAF, l.DS_NIVEL_1, l.DS_NIVEL_2, l.DS_NIVEL_3, l.DS_NIVEL_4, l.DS_NIVEL_5, l._origem_tabela
    FROM leveled l
    LEFT JOIN (
        SELECT b.*, TRUE AS _has FROM bp_sums b
    ) b ON l.GRUPO_DFP_TRATADO = 'BP' AND b.CNPJ_CIA = l.CNPJ_CIA AND b.DT_REFER = l.DT_REFER AND b.VERSAO = l.VERSAO
        AND b.CD_CONTA = l.CD_CONTA
    LEFT JOIN bp_status bs ON l.GRUPO_DFP_TRATADO = 'BP' AND bs.CNPJ_CIA = l.CNPJ_CIA AND bs.DT_REFER = l.DT_REFER AND bs.VERSAO = l.VERSAO
    LEFT JOIN dre_status ds ON l.GRUPO_DFP_TRATADO = 'DRE' AND ds.CNPJ_CIA = l.CNPJ_CIA AND ds.DT_REFER = l.DT_REFER AND ds.VERSAO = l.VERSAO
    LEFT JOIN dfc_status fs ON l.GRUPO_DFP_TRATADO = 'DFC' AND fs.CNPJ_CIA = l.CNPJ_CIA AND fs.DT_REFER = l.DT_REFER AND fs.VERSAO = l.VERSAO
),
n1_bp AS (SELECT * FROM curated WHERE GRUPO_DFP_TRATADO = 'BP'),
n1_dre AS (SELECT * FROM curated WHERE GRUPO_DFP_TRATADO = 'DRE'),
n1_dfc AS (SELECT * FROM curated WHERE GRUPO_DFP_TRATADO = 'DFC')
