"""Cross-check SQL (DuckDB dialect) for the invoicing and tax jobs.

Each constant reads the raw tables registered as views under their own names
(``nf_cabecalho``, ``nf_itens``, ``produtos``, ``pessoas``, ``aliquotas_uf``,
``regras_st``) and states the result of the invoice job of the same name,
written independently of the DataFrame code, so tests can compare the two.
"""

from __future__ import annotations

# The 27 Brazilian state codes.
_STATES = ("'AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN',"
           "'RO','RR','RS','SC','SE','SP','TO'")


def _state_or_null(col: str) -> str:
    return f"CASE WHEN upper(trim({col})) IN ({_STATES}) THEN upper(trim({col})) END"


def _code(col: str, width: int) -> str:
    """Digits only, left-padded to ``width``; blank or NULL gives NULL."""
    return (f"CASE WHEN {col} IS NULL OR trim({col}) = '' THEN NULL "
            f"ELSE CASE WHEN length(regexp_replace({col}, '[^0-9]', '', 'g')) >= {width} "
            f"THEN regexp_replace({col}, '[^0-9]', '', 'g') "
            f"ELSE lpad(regexp_replace({col}, '[^0-9]', '', 'g'), {width}, '0') END END")


def _r2(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(18,2))"


# Current headers (newest receipt per id), distinct lines, their prices, state rates and clean rules.
BASE_CTE = f"""
WITH headers AS (
  SELECT id, filial_id, emitente_id, destinatario_id, numero, serie, modelo,
         upper(strip_accents(trim(tipo_operacao))) AS tipo_operacao,
         {_state_or_null('uf_origem')} AS uf_origem, {_state_or_null('uf_destino')} AS uf_destino,
         ind_final, data_emissao, upper(strip_accents(trim(status))) AS status, estoque_postado, recebido_em
  FROM nf_cabecalho
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY recebido_em DESC) = 1
),
lines AS (SELECT DISTINCT ON (nf_id, item) * FROM nf_itens),
priced AS (
  SELECT l.*, CAST(CASE WHEN l.v_unit IS NULL OR l.v_unit = 0 THEN coalesce(p.preco_venda, 0) ELSE l.v_unit END AS DECIMAL(18,2)) AS v_unit_efetivo
  FROM lines l LEFT JOIN produtos p ON p.id = l.produto_id
),
pricing AS (
  SELECT *, {_r2('qtd * v_unit_efetivo')} AS v_bruto,
         {_r2('round(qtd * v_unit_efetivo, 2) - coalesce(desconto, 0) + coalesce(frete, 0) + coalesce(seguro, 0) + coalesce(outras, 0)')} AS v_total
  FROM priced
),
rates_src AS (
  SELECT upper(trim(uf)) AS uf, aliq_icms_interna AS icms, aliq_fcp AS fcp FROM aliquotas_uf WHERE trim(coalesce(uf, '')) <> ''
  QUALIFY row_number() OVER (PARTITION BY upper(trim(uf)) ORDER BY linha DESC) = 1
),
rates AS (
  SELECT coalesce(r.uf, s.uf) AS uf, CAST(coalesce(r.icms, 0) AS DECIMAL(7,4)) AS icms, CAST(coalesce(r.fcp, 0) AS DECIMAL(7,4)) AS fcp
  FROM rates_src r FULL OUTER JOIN (SELECT unnest([{_STATES}]) AS uf) s ON r.uf = s.uf
),
rules AS (
  SELECT id, upper(trim(uf_origem)) AS uf_origem, upper(trim(uf_destino)) AS uf_destino,
         {_code('ncm', 8)} AS ncm, {_code('cest', 7)} AS cest, {_code('cfop', 4)} AS cfop,
         coalesce(vig_ini, DATE '2026-01-01') AS vig_ini, vig_fim,
         CAST(coalesce(prioridade, 0) AS INTEGER) AS prioridade, coalesce(ativo, true) AS ativo,
         CAST(coalesce(mva, 0) AS DECIMAL(7,4)) AS mva, CAST(coalesce(red_bc_st, 0) AS DECIMAL(7,4)) AS red_bc_st,
         aliq_icms_interna_dest, aliq_fcp_dest
  FROM regras_st
  WHERE trim(coalesce(uf_origem, '')) <> '' AND trim(coalesce(uf_destino, '')) <> ''
),
region(uf, reg) AS (VALUES
  ('AC','N'),('AP','N'),('AM','N'),('PA','N'),('RO','N'),('RR','N'),('TO','N'),
  ('AL','NE'),('BA','NE'),('CE','NE'),('MA','NE'),('PB','NE'),('PE','NE'),('PI','NE'),('RN','NE'),('SE','NE'),
  ('DF','CO'),('GO','CO'),('MT','CO'),('MS','CO'),
  ('ES','SE'),('MG','SE'),('RJ','SE'),('SP','SE'),
  ('PR','S'),('RS','S'),('SC','S')),
inter AS (
  SELECT p.nf_id, p.item,
         CAST(CASE WHEN p.importado THEN 4
                   WHEN coalesce(ro.reg, 'SE') IN ('S', 'SE') AND coalesce(rd.reg, 'SE') IN ('N', 'NE', 'CO') THEN 7
                   ELSE 12 END AS DECIMAL(7,4)) AS p_interestadual
  FROM pricing p LEFT JOIN headers h ON h.id = p.nf_id
       LEFT JOIN region ro ON ro.uf = h.uf_origem LEFT JOIN region rd ON rd.uf = h.uf_destino
),
matched AS (
  SELECT p.nf_id, p.item,
         (SELECT r.id FROM rules r
          WHERE r.ativo AND r.uf_origem = h.uf_origem AND r.uf_destino = h.uf_destino
            AND r.vig_ini <= h.data_emissao AND (r.vig_fim IS NULL OR h.data_emissao <= r.vig_fim)
            AND (r.ncm IS NULL OR r.ncm = {_code('p.ncm', 8)})
            AND (r.cest IS NULL OR r.cest = {_code('p.cest', 7)})
            AND (r.cfop IS NULL OR r.cfop = {_code('p.cfop', 4)})
          ORDER BY r.prioridade DESC,
                   (CASE WHEN r.ncm IS NULL THEN 0 ELSE 4 END + CASE WHEN r.cest IS NULL THEN 0 ELSE 2 END
                    + CASE WHEN r.cfop IS NULL THEN 0 ELSE 1 END) DESC,
                   r.id
          LIMIT 1) AS regra_id
  FROM pricing p LEFT JOIN headers h ON h.id = p.nf_id
),
st AS (
  SELECT p.nf_id, p.item, m.regra_id, p.v_total, i.p_interestadual, r.mva, r.red_bc_st,
         CAST(CASE WHEN coalesce(r.aliq_icms_interna_dest, 0) <> 0 THEN r.aliq_icms_interna_dest ELSE coalesce(s.icms, 0) END AS DECIMAL(38,10)) * 0.01::DECIMAL(3,2) AS internal,
         CAST(CASE WHEN coalesce(r.aliq_fcp_dest, 0) <> 0 THEN r.aliq_fcp_dest ELSE coalesce(s.fcp, 0) END AS DECIMAL(38,10)) * 0.01::DECIMAL(3,2) AS fcp
  FROM pricing p JOIN matched m USING (nf_id, item) JOIN inter i USING (nf_id, item)
       LEFT JOIN rules r ON r.id = m.regra_id LEFT JOIN headers h ON h.id = p.nf_id LEFT JOIN rates s ON s.uf = h.uf_destino
),
st_calc AS (
  SELECT nf_id, item, regra_id,
         CASE WHEN regra_id IS NOT NULL THEN {_r2('CAST(v_total AS DECIMAL(38,10)) * (1 + mva * 0.01::DECIMAL(3,2)) * (1 - red_bc_st * 0.01::DECIMAL(3,2))')} END AS v_bc_st,
         CASE WHEN regra_id IS NOT NULL THEN {_r2('CAST(v_total AS DECIMAL(38,10)) * p_interestadual * 0.01::DECIMAL(3,2)')} END AS v_icms_proprio,
         internal, fcp
  FROM st
),
st_out AS (
  SELECT nf_id, item, regra_id, v_bc_st, v_icms_proprio,
         CASE WHEN regra_id IS NOT NULL THEN greatest({_r2('CAST(v_bc_st AS DECIMAL(38,10)) * internal - v_icms_proprio')}, 0) END AS v_icms_st,
         CASE WHEN regra_id IS NOT NULL THEN {_r2('CAST(v_bc_st AS DECIMAL(38,10)) * fcp')} END AS v_fcp_st
  FROM st_calc
),
difal AS (
  SELECT p.nf_id, p.item,
         coalesce(h.ind_final, false) AND h.uf_origem <> h.uf_destino
           AND coalesce(CASE WHEN pe.ind_ie_dest IN (1, 2, 9) THEN pe.ind_ie_dest END, 9) = 9 AS applies,
         p.v_total, i.p_interestadual, CAST(s.icms AS DECIMAL(38,10)) * 0.01::DECIMAL(3,2) AS internal, CAST(s.fcp AS DECIMAL(38,10)) * 0.01::DECIMAL(3,2) AS fcp
  FROM pricing p JOIN inter i USING (nf_id, item) LEFT JOIN headers h ON h.id = p.nf_id
       LEFT JOIN pessoas pe ON pe.id = h.destinatario_id LEFT JOIN rates s ON s.uf = h.uf_destino
),
difal_out AS (
  SELECT nf_id, item,
         CASE WHEN applies THEN greatest({_r2('CAST(v_total AS DECIMAL(38,10)) * (internal - p_interestadual * 0.01::DECIMAL(3,2))')}, 0) END AS v_difal_total,
         CASE WHEN applies THEN greatest({_r2('CAST(v_total AS DECIMAL(38,10)) * (internal - p_interestadual * 0.01::DECIMAL(3,2))')}, 0) END AS v_icms_ufdest,
         CASE WHEN applies THEN CAST(0 AS DECIMAL(18,2)) END AS v_icms_ufremet,
         CASE WHEN applies THEN {_r2('CAST(v_total AS DECIMAL(38,10)) * fcp')} END AS v_fcp_ufdest
  FROM difal
),
estimate AS (
  SELECT p.nf_id, p.item, p.v_total AS v_bc,
         h.id IS NULL OR h.status = 'CANCELADA' AS zeroed,
         {_r2('abs(p.v_total) * 0.18')} * sign(p.v_total) AS icms,
         {_r2('abs(p.v_total) * 0.0165')} * sign(p.v_total) AS pis,
         {_r2('abs(p.v_total) * 0.076')} * sign(p.v_total) AS cofins
  FROM pricing p LEFT JOIN headers h ON h.id = p.nf_id
),
estimate_out AS (
  SELECT nf_id, item, v_bc,
         CAST(CASE WHEN zeroed THEN 0 ELSE v_bc END AS DECIMAL(18,2)) AS valor,
         CAST(CASE WHEN zeroed THEN 0 ELSE icms END AS DECIMAL(18,2)) AS v_icms,
         CAST(CASE WHEN zeroed THEN 0 ELSE pis END AS DECIMAL(18,2)) AS v_pis,
         CAST(CASE WHEN zeroed THEN 0 ELSE cofins END AS DECIMAL(18,2)) AS v_cofins
  FROM estimate
)
"""

# Newest receipt per invoice id, codes folded; a different route from the job's max_by.
CURRENT_HEADERS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY recebido_em DESC) AS rn FROM nf_cabecalho
)
SELECT id, filial_id, emitente_id, destinatario_id, numero, serie, modelo,
       upper(strip_accents(trim(tipo_operacao))) AS tipo_operacao,
       CASE WHEN upper(trim(uf_origem)) IN ('AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO') THEN upper(trim(uf_origem)) END AS uf_origem,
       CASE WHEN upper(trim(uf_destino)) IN ('AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO') THEN upper(trim(uf_destino)) END AS uf_destino,
       ind_final, data_emissao, upper(strip_accents(trim(status))) AS status, estoque_postado, recebido_em
FROM ranked WHERE rn = 1
"""

INVOICE_LINE_PRICING_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (nf_id, item) * FROM nf_itens),
priced AS (
  SELECT l.nf_id, l.item,
         CAST(CASE WHEN l.v_unit IS NULL OR l.v_unit = 0 THEN coalesce(p.preco_venda, 0) ELSE l.v_unit END AS DECIMAL(18,2)) AS v_unit_efetivo,
         l.qtd, l.desconto, l.frete, l.seguro, l.outras
  FROM lines l LEFT JOIN produtos p ON p.id = l.produto_id
)
SELECT nf_id, item, v_unit_efetivo,
       CAST(round(qtd * v_unit_efetivo, 2) AS DECIMAL(18,2)) AS v_bruto,
       CAST(round(round(qtd * v_unit_efetivo, 2) - coalesce(desconto, 0) + coalesce(frete, 0) + coalesce(seguro, 0) + coalesce(outras, 0), 2) AS DECIMAL(18,2)) AS v_total
FROM priced
"""

STATE_RATES_SQL = r"""
WITH cleaned AS (
  SELECT upper(trim(uf)) AS uf, linha, aliq_icms_interna, aliq_fcp FROM aliquotas_uf WHERE trim(coalesce(uf, '')) <> ''
),
newest AS (
  SELECT uf, aliq_icms_interna AS icms, aliq_fcp AS fcp FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY uf ORDER BY linha DESC) = 1
),
states AS (SELECT unnest(['AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO']) AS uf)
SELECT coalesce(n.uf, s.uf) AS uf,
       CAST(coalesce(n.icms, 0) AS DECIMAL(7,4)) AS aliq_icms_interna,
       CAST(coalesce(n.fcp, 0) AS DECIMAL(7,4)) AS aliq_fcp
FROM newest n FULL OUTER JOIN states s ON n.uf = s.uf
"""

HEADER_FIRST_RECEIPT_SQL = r"""
SELECT id, status, recebido_em FROM nf_cabecalho
QUALIFY row_number() OVER (PARTITION BY id ORDER BY recebido_em) = 1
"""

NEWEST_INVOICES_SQL = BASE_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY data_emissao DESC NULLS LAST, id DESC) AS INTEGER) AS posicao, id, data_emissao, status
FROM headers QUALIFY posicao <= 50
"""

INTERSTATE_RATE_SQL = BASE_CTE + "SELECT nf_id, item, p_interestadual FROM inter"

TAX_RULE_IMPORT_SQL = BASE_CTE + r"""
SELECT id, uf_origem, uf_destino, ncm, cest, cfop, vig_ini, vig_fim, prioridade, ativo, mva, red_bc_st,
       aliq_icms_interna_dest, aliq_fcp_dest
FROM rules
"""

TAX_RULE_MATCHING_SQL = BASE_CTE + "SELECT nf_id, item, regra_id FROM matched"

ST_CALCULATION_SQL = BASE_CTE + "SELECT nf_id, item, v_bc_st, v_icms_proprio, v_icms_st, v_fcp_st FROM st_out"

DIFAL_CALCULATION_SQL = BASE_CTE + r"""
SELECT nf_id, item, v_difal_total, v_icms_ufdest, v_icms_ufremet, v_fcp_ufdest FROM difal_out
"""

INVOICE_ITEM_TAXES_SQL = BASE_CTE + r"""
SELECT p.nf_id, p.item, p.v_bruto, p.v_total, i.p_interestadual, s.regra_id, s.v_bc_st, s.v_icms_proprio, s.v_icms_st,
       s.v_fcp_st, d.v_difal_total, d.v_icms_ufdest, d.v_icms_ufremet, d.v_fcp_ufdest
FROM pricing p JOIN inter i USING (nf_id, item) JOIN st_out s USING (nf_id, item) JOIN difal_out d USING (nf_id, item)
"""

INVOICE_TOTALS_SQL = BASE_CTE + r"""
SELECT p.nf_id,
       CAST(sum(p.v_bruto) AS DECIMAL(18,2)) AS v_prod,
       CAST(sum(coalesce(p.desconto, 0)) AS DECIMAL(18,2)) AS v_desc,
       CAST(sum(coalesce(p.frete, 0)) AS DECIMAL(18,2)) AS v_frete,
       CAST(sum(coalesce(p.seguro, 0)) AS DECIMAL(18,2)) AS v_seg,
       CAST(sum(coalesce(p.outras, 0)) AS DECIMAL(18,2)) AS v_outro,
       CAST(sum(p.v_total) AS DECIMAL(18,2)) AS v_nf,
       CAST(sum(coalesce(s.v_icms_st, 0)) AS DECIMAL(18,2)) AS total_icms_st,
       CAST(sum(coalesce(s.v_fcp_st, 0)) AS DECIMAL(18,2)) AS total_fcp_st,
       CAST(sum(coalesce(d.v_icms_ufdest, 0)) AS DECIMAL(18,2)) AS total_icms_ufdest,
       CAST(sum(coalesce(d.v_icms_ufremet, 0)) AS DECIMAL(18,2)) AS total_icms_ufremet,
       CAST(sum(coalesce(d.v_fcp_ufdest, 0)) AS DECIMAL(18,2)) AS total_fcp_ufdest
FROM pricing p JOIN headers h ON h.id = p.nf_id JOIN st_out s USING (nf_id, item) JOIN difal_out d USING (nf_id, item)
GROUP BY p.nf_id
"""

ST_BY_RULE_SQL = BASE_CTE + r"""
SELECT regra_id, count(*) AS linhas, CAST(sum(v_bc_st) AS DECIMAL(20,2)) AS v_bc_st,
       CAST(sum(v_icms_st) AS DECIMAL(20,2)) AS v_icms_st, CAST(sum(v_fcp_st) AS DECIMAL(20,2)) AS v_fcp_st
FROM st_out WHERE regra_id IS NOT NULL GROUP BY regra_id
"""

DIFAL_BY_DESTINATION_SQL = BASE_CTE + r"""
SELECT h.uf_destino, count(*) AS linhas, count(DISTINCT d.nf_id) AS notas,
       CAST(sum(d.v_difal_total) AS DECIMAL(20,2)) AS v_difal, CAST(sum(d.v_icms_ufdest) AS DECIMAL(20,2)) AS v_icms_ufdest,
       CAST(sum(d.v_fcp_ufdest) AS DECIMAL(20,2)) AS v_fcp_ufdest
FROM difal_out d JOIN headers h ON h.id = d.nf_id WHERE d.v_difal_total IS NOT NULL GROUP BY h.uf_destino
"""

INVOICE_LINE_TAX_ESTIMATE_SQL = BASE_CTE + "SELECT * FROM estimate_out"

DESTINATION_TAX_ESTIMATE_SQL = BASE_CTE + f"""
, by_state AS (
  SELECT e.*, CASE WHEN r.icms > 0 THEN r.icms ELSE 18 END AS aliq
  FROM estimate_out e LEFT JOIN headers h ON h.id = e.nf_id LEFT JOIN rates r ON r.uf = h.uf_destino
)
SELECT nf_id, item, v_bc, valor, CAST(aliq AS DECIMAL(7,4)) AS aliq_icms,
       CAST({_r2('abs(valor) * aliq * 0.01::DECIMAL(3,2)')} * sign(valor) AS DECIMAL(18,2)) AS v_icms, v_pis, v_cofins
FROM by_state
"""

INVOICE_TOTAL_ROLLUP_SQL = BASE_CTE + r"""
, per AS (
  SELECT e.nf_id, sum(e.valor) AS total_produtos, sum(e.v_icms) AS v_icms, sum(e.v_pis) AS v_pis, sum(e.v_cofins) AS v_cofins,
         sum(coalesce(p.frete, 0)) AS frete, sum(coalesce(p.desconto, 0)) AS desconto,
         sum(coalesce(p.seguro, 0) + coalesce(p.outras, 0)) AS outros
  FROM estimate_out e JOIN pricing p USING (nf_id, item) GROUP BY e.nf_id
)
SELECT h.id, CAST(coalesce(total_produtos, 0) AS DECIMAL(18,2)) AS total_produtos, CAST(coalesce(frete, 0) AS DECIMAL(18,2)) AS frete,
       CAST(coalesce(desconto, 0) AS DECIMAL(18,2)) AS desconto, CAST(coalesce(outros, 0) AS DECIMAL(18,2)) AS outros,
       CAST(coalesce(v_icms, 0) AS DECIMAL(18,2)) AS v_icms, CAST(coalesce(v_pis, 0) AS DECIMAL(18,2)) AS v_pis,
       CAST(coalesce(v_cofins, 0) AS DECIMAL(18,2)) AS v_cofins,
       CAST(round(coalesce(total_produtos, 0) + coalesce(frete, 0) + coalesce(outros, 0) - coalesce(desconto, 0), 2) AS DECIMAL(18,2)) AS total_nfe
FROM headers h LEFT JOIN per ON per.nf_id = h.id
"""

MONTHLY_TAX_KPIS_SQL = BASE_CTE + r"""
SELECT CAST(date_trunc('month', h.data_emissao) AS DATE) AS mes, count(DISTINCT e.nf_id) AS notas,
       CAST(sum(e.valor) AS DECIMAL(20,2)) AS valor, CAST(sum(e.valor) AS DOUBLE) / count(DISTINCT e.nf_id) AS ticket,
       CAST(sum(e.v_icms) AS DECIMAL(20,2)) AS v_icms, CAST(sum(e.v_pis) AS DECIMAL(20,2)) AS v_pis,
       CAST(sum(e.v_cofins) AS DECIMAL(20,2)) AS v_cofins
FROM estimate_out e JOIN headers h ON h.id = e.nf_id WHERE h.data_emissao IS NOT NULL GROUP BY 1
"""

TAXES_BY_STATE_CFOP_SQL = BASE_CTE + r"""
, per AS (
  SELECT h.uf_destino, nullif(trim(p.cfop), '') AS cfop, CAST(sum(e.v_bc) AS DECIMAL(20,2)) AS receita,
         CAST(sum(e.v_icms) AS DECIMAL(20,2)) AS v_icms, CAST(sum(e.v_pis) AS DECIMAL(20,2)) AS v_pis,
         CAST(sum(e.v_cofins) AS DECIMAL(20,2)) AS v_cofins
  FROM estimate_out e JOIN pricing p USING (nf_id, item) LEFT JOIN headers h ON h.id = e.nf_id GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY receita DESC, uf_destino NULLS LAST, cfop NULLS LAST) AS INTEGER) AS posicao,
       uf_destino, cfop, receita, v_icms, v_pis, v_cofins
FROM per QUALIFY posicao <= 50
"""

TAXES_BY_CFOP_CST_SQL = BASE_CTE + r"""
, per AS (
  SELECT nullif(trim(p.cfop), '') AS cfop, nullif(trim(p.cst_icms), '') AS cst_icms, CAST(sum(e.v_bc) AS DECIMAL(20,2)) AS receita,
         count(*) AS linhas, CAST(sum(e.v_icms) AS DECIMAL(20,2)) AS v_icms, CAST(sum(e.v_pis) AS DECIMAL(20,2)) AS v_pis,
         CAST(sum(e.v_cofins) AS DECIMAL(20,2)) AS v_cofins
  FROM estimate_out e JOIN pricing p USING (nf_id, item) GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY receita DESC, cfop NULLS LAST, cst_icms NULLS LAST) AS INTEGER) AS posicao,
       cfop, cst_icms, receita, linhas, v_icms, v_pis, v_cofins
FROM per QUALIFY posicao <= 200
"""

TAX_BURDEN_SQL = BASE_CTE + r"""
, per AS (
  SELECT h.uf_destino, CAST(sum(e.v_bc) AS DECIMAL(20,2)) AS bruto, CAST(sum(e.v_icms + e.v_pis + e.v_cofins) AS DECIMAL(20,2)) AS impostos
  FROM estimate_out e LEFT JOIN headers h ON h.id = e.nf_id GROUP BY 1
)
SELECT uf_destino, bruto, impostos, CASE WHEN bruto > 0 THEN CAST(impostos AS DOUBLE) / CAST(bruto AS DOUBLE) ELSE 0 END AS carga,
       CASE WHEN bruto > 0 THEN CAST(impostos AS DOUBLE) / CAST(bruto AS DOUBLE) ELSE 0 END >= 0.18 AS alta
FROM per
"""

INVOICE_CFOP_FILL_SQL = BASE_CTE + r"""
SELECT p.nf_id, p.item,
       CASE WHEN trim(coalesce(p.cfop, '')) <> '' THEN trim(p.cfop)
            WHEN h.tipo_operacao = 'ENTRADA' THEN CASE WHEN coalesce(h.uf_origem = h.uf_destino, false) THEN '1102' ELSE '2102' END
            WHEN h.tipo_operacao = 'SAIDA' THEN CASE WHEN coalesce(h.uf_origem = h.uf_destino, false) THEN '5102' ELSE '6102' END
       END AS cfop,
       trim(coalesce(p.cfop, '')) = '' AND h.tipo_operacao IN ('ENTRADA', 'SAIDA') AS sugerido
FROM pricing p LEFT JOIN headers h ON h.id = p.nf_id
"""

_SALES_BASE = r"""
, base AS (
  SELECT p.nf_id, p.item, h.data_emissao, h.status, h.tipo_operacao, h.uf_destino, p.produto_id, pr.categoria, pr.marca,
         pe.nome AS destinatario, p.v_total AS valor, coalesce(h.status = 'CANCELADA', false) AS void, h.destinatario_id
  FROM pricing p LEFT JOIN headers h ON h.id = p.nf_id LEFT JOIN produtos pr ON pr.id = p.produto_id
       LEFT JOIN pessoas pe ON pe.id = h.destinatario_id
)
"""

INVOICE_SALES_BASE_SQL = BASE_CTE + _SALES_BASE + r"""
SELECT nf_id, item, data_emissao, status, tipo_operacao, uf_destino, produto_id, categoria, marca, destinatario, valor, void
FROM base
"""

CUSTOMER_REVENUE_RANKING_SQL = BASE_CTE + _SALES_BASE + r"""
, per AS (
  SELECT destinatario_id, CAST(sum(valor) AS DECIMAL(20,2)) AS receita, count(DISTINCT nf_id) AS notas
  FROM base WHERE tipo_operacao = 'SAIDA' AND NOT void AND destinatario_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY receita DESC, destinatario_id) AS INTEGER) AS posicao, per.destinatario_id, pe.nome, receita, notas
FROM per LEFT JOIN pessoas pe ON pe.id = per.destinatario_id QUALIFY posicao <= 20
"""

DRAFT_LINE_RENUMBERING_SQL = BASE_CTE + r"""
SELECT l.nf_id, l.item, CAST(row_number() OVER (PARTITION BY l.nf_id ORDER BY l.item) AS INTEGER) AS item_novo
FROM lines l JOIN headers h ON h.id = l.nf_id AND h.status = 'RASCUNHO' JOIN produtos pr ON pr.id = l.produto_id
"""

INVOICE_CONSTRAINT_CHECK_SQL = r"""
SELECT 'pk_cabecalho' AS regra, CAST(id AS VARCHAR) AS chave, count(*) AS linhas FROM nf_cabecalho GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'pk_itens', nf_id || '/' || item, count(*) FROM nf_itens GROUP BY nf_id, item HAVING count(*) > 1
UNION ALL SELECT 'nn_data_emissao', CAST(id AS VARCHAR), count(*) FROM nf_cabecalho WHERE data_emissao IS NULL GROUP BY id
UNION ALL SELECT 'nn_destinatario', CAST(id AS VARCHAR), count(*) FROM nf_cabecalho WHERE destinatario_id IS NULL GROUP BY id
UNION ALL SELECT 'fk_itens_nf', CAST(nf_id AS VARCHAR), count(*) FROM nf_itens
          WHERE nf_id NOT IN (SELECT id FROM nf_cabecalho) GROUP BY nf_id
UNION ALL SELECT 'fk_itens_produto', CAST(produto_id AS VARCHAR), count(*) FROM nf_itens
          WHERE produto_id IS NOT NULL AND produto_id NOT IN (SELECT id FROM produtos) GROUP BY produto_id
UNION ALL SELECT 'fk_destinatario', CAST(destinatario_id AS VARCHAR), count(*) FROM nf_cabecalho
          WHERE destinatario_id IS NOT NULL AND destinatario_id NOT IN (SELECT id FROM pessoas) GROUP BY destinatario_id
UNION ALL SELECT 'uq_sku', upper(trim(sku)), count(*) FROM produtos GROUP BY upper(trim(sku)) HAVING count(*) > 1
"""

TAX_RULE_EXPANSION_SQL = BASE_CTE + f"""
, states AS (SELECT unnest([{_STATES}]) AS uf),
pairs AS (SELECT o.uf AS uf_origem, d.uf AS uf_destino FROM states o, states d WHERE o.uf <> d.uf),
base AS (SELECT * FROM rules WHERE ativo AND prioridade = 20),
copies AS (
  SELECT b.id AS base_id, p.uf_origem, p.uf_destino, b.ncm, b.cest, b.cfop, b.vig_ini, b.vig_fim, b.prioridade, b.ativo,
         b.mva, b.red_bc_st, b.aliq_icms_interna_dest, b.aliq_fcp_dest
  FROM base b, pairs p
),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY uf_origem, uf_destino, ncm, cest, cfop, vig_ini, vig_fim, prioridade, ativo, mva,
                                             red_bc_st, aliq_icms_interna_dest, aliq_fcp_dest
                               ORDER BY base_id, uf_origem, uf_destino) AS nth,
         EXISTS (SELECT 1 FROM rules r
                 WHERE r.uf_origem IS NOT DISTINCT FROM c.uf_origem AND r.uf_destino IS NOT DISTINCT FROM c.uf_destino
                   AND r.ncm IS NOT DISTINCT FROM c.ncm AND r.cest IS NOT DISTINCT FROM c.cest AND r.cfop IS NOT DISTINCT FROM c.cfop
                   AND r.vig_ini IS NOT DISTINCT FROM c.vig_ini AND r.vig_fim IS NOT DISTINCT FROM c.vig_fim
                   AND r.prioridade IS NOT DISTINCT FROM c.prioridade AND r.ativo IS NOT DISTINCT FROM c.ativo
                   AND r.mva IS NOT DISTINCT FROM c.mva AND r.red_bc_st IS NOT DISTINCT FROM c.red_bc_st
                   AND r.aliq_icms_interna_dest IS NOT DISTINCT FROM c.aliq_icms_interna_dest
                   AND r.aliq_fcp_dest IS NOT DISTINCT FROM c.aliq_fcp_dest) AS exists_before
  FROM copies c
),
flagged AS (SELECT *, nth = 1 AND NOT exists_before AS criado FROM keyed)
SELECT base_id, uf_origem, uf_destino, criado,
       CASE WHEN criado THEN (SELECT max(id) FROM regras_st)
            + sum(CASE WHEN criado THEN 1 ELSE 0 END) OVER (ORDER BY base_id, uf_origem, uf_destino ROWS UNBOUNDED PRECEDING) END AS novo_id
FROM flagged
"""

PRODUCT_AFFINITY_PAIRS_SQL = BASE_CTE + """, sold AS (
  SELECT DISTINCT nf_id, produto_id FROM lines JOIN headers h ON h.id = nf_id
  WHERE tipo_operacao = 'SAIDA' AND h.status IS DISTINCT FROM 'CANCELADA' AND produto_id IS NOT NULL
),
per AS (SELECT produto_id, count(*) AS n FROM sold GROUP BY ALL),
pairs AS (
  SELECT a.produto_id AS produto_a, b.produto_id AS produto_b, count(*) AS notas
  FROM sold a JOIN sold b ON a.nf_id = b.nf_id AND a.produto_id < b.produto_id GROUP BY ALL
)
SELECT produto_a, produto_b, notas, notas / t.n AS suporte, notas::DOUBLE * t.n / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN per x ON x.produto_id = produto_a JOIN per y ON y.produto_id = produto_b,
     (SELECT count(DISTINCT nf_id)::DOUBLE AS n FROM sold) t
"""

INVOICE_JSON_EXCHANGE_SQL = f"""
SELECT h.id AS nf_id, t.item, h.status, h.recebido_em, l.sku, l.descricao, l.qtd, l.v_unit, t.v_total, t.v_icms_st, t.v_icms_ufdest, n.v_nf
FROM ({CURRENT_HEADERS_SQL}) h
LEFT JOIN ({INVOICE_ITEM_TAXES_SQL}) t ON t.nf_id = h.id
LEFT JOIN (SELECT DISTINCT nf_id, item, sku, descricao, qtd, v_unit FROM nf_itens) l ON l.nf_id = t.nf_id AND l.item = t.item
LEFT JOIN ({INVOICE_TOTALS_SQL}) n ON n.nf_id = h.id
"""

INVOICE_STATUS_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT id, recebido_em, upper(strip_accents(trim(status))) AS status FROM nf_cabecalho),
c AS (SELECT *, status IS DISTINCT FROM lag(status) OVER w OR row_number() OVER w = 1 AS muda FROM v WINDOW w AS (PARTITION BY id ORDER BY recebido_em)),
p AS (SELECT *, count(*) FILTER (WHERE muda) OVER (PARTITION BY id ORDER BY recebido_em) AS n FROM c),
g AS (SELECT id, n, min(recebido_em) AS desde, any_value(status) AS status, count(*) AS versoes FROM p GROUP BY id, n)
SELECT id, desde, lead(desde) OVER (PARTITION BY id ORDER BY n) AS ate, status, versoes FROM g
"""

ICMS_PERIOD_CLOSING_SQL = f"""
WITH RECURSIVE m AS (
  SELECT h.filial_id, CAST(date_trunc('month', h.data_emissao) AS DATE) AS mes,
         coalesce(sum(e.v_icms) FILTER (WHERE h.tipo_operacao = 'SAIDA'), 0)::DECIMAL(20,2) AS debito,
         coalesce(sum(e.v_icms) FILTER (WHERE h.tipo_operacao = 'ENTRADA'), 0)::DECIMAL(20,2) AS credito
  FROM ({CURRENT_HEADERS_SQL}) c JOIN (SELECT DISTINCT id, recebido_em, filial_id, data_emissao, upper(strip_accents(trim(tipo_operacao))) AS tipo_operacao
        FROM nf_cabecalho) h ON h.id = c.id AND h.recebido_em = c.recebido_em
  LEFT JOIN ({INVOICE_LINE_TAX_ESTIMATE_SQL}) e ON e.nf_id = h.id
  WHERE c.status = 'EMITIDA' AND h.tipo_operacao IN ('SAIDA', 'ENTRADA') AND h.data_emissao IS NOT NULL GROUP BY ALL
), o AS (SELECT *, row_number() OVER (PARTITION BY filial_id ORDER BY mes) AS n FROM m),
r AS (
  SELECT filial_id, n, mes, debito, credito, 0::DECIMAL(20,2) AS credito_anterior,
         greatest(credito - debito, 0)::DECIMAL(20,2) AS credito_final FROM o WHERE n = 1
  UNION ALL
  SELECT o.filial_id, o.n, o.mes, o.debito, o.credito, r.credito_final, greatest(r.credito_final + o.credito - o.debito, 0)::DECIMAL(20,2)
  FROM r JOIN o ON o.filial_id = r.filial_id AND o.n = r.n + 1
)
SELECT filial_id, mes, debito, credito, credito_anterior,
       greatest(debito - credito - credito_anterior, 0)::DECIMAL(20,2) AS a_recolher, credito_final FROM r
"""

CANCELLED_SALE_REBILLING_SQL = BASE_CTE + """, vendas AS (SELECT * FROM headers WHERE tipo_operacao = 'SAIDA'),
rascunhos AS (SELECT destinatario_id, max(id) AS id FROM vendas WHERE status = 'RASCUNHO' GROUP BY 1),
linhas AS (SELECT DISTINCT * FROM nf_itens),
somadas AS (
  SELECT r.id AS nf_id, l.nf_id AS origem_nf_id, l.item, l.produto_id, p.sku, p.descricao, p.ncm, p.cest,
         CASE WHEN d.uf_origem = d.uf_destino THEN '5102' ELSE '6102' END AS cfop, l.qtd,
         CASE WHEN coalesce(l.v_unit, 0) = 0 THEN coalesce(p.preco_venda, 0) ELSE l.v_unit END AS v_unit
  FROM vendas c JOIN rascunhos r USING (destinatario_id) JOIN headers d ON d.id = r.id JOIN linhas l ON l.nf_id = c.id JOIN produtos p ON p.id = l.produto_id
  WHERE c.status = 'CANCELADA' AND l.qtd > 0
), todas AS (
  SELECT nf_id, NULL AS origem_nf_id, item, produto_id, sku, descricao, ncm, cest, cfop, qtd, v_unit FROM linhas WHERE nf_id IN (SELECT nf_id FROM somadas)
  UNION ALL SELECT * FROM somadas
)
SELECT nf_id, row_number() OVER (PARTITION BY nf_id ORDER BY origem_nf_id NULLS FIRST, item) AS item_novo,
       origem_nf_id, item, produto_id, sku, descricao, ncm, cest, cfop, qtd, v_unit FROM todas
"""
