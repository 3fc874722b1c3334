"""Cross-check SQL (DuckDB dialect) for the sales reports.

Each constant reads the raw export registered as the view ``vendas_planas``
and states the result of the sales job of the same name, written
independently of the DataFrame code, so tests can compare the two.
"""

from __future__ import annotations

from notaflow.functions.codes import STATE_CENTRES

# Unicode White_Space characters, as an RE2 character class.
_WS = r"[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _strip_number(col: str) -> str:
    return f"regexp_replace({col}, 'R\\$|%|{_WS}', '', 'g')"


def _missing(expr: str) -> str:
    return f"({expr} IS NULL OR lower({expr}) IN ('', 'nan', 'none', 'n/a'))"


def _to_decimal(expr: str) -> str:
    plain = f"CASE WHEN contains({expr}, ',') THEN replace(replace({expr}, '.', ''), ',', '.') ELSE {expr} END"
    return f"TRY_CAST({plain} AS DECIMAL(38,10))"


_DIMENSIONS = ("cliente", "cidade", "uf", "canal", "categoria", "marca", "produto")
_PLAIN = ("pedido", "ean", "forma_pagamento", "status", "cfop", "cst_icms")
_NUMBERS = (("quantidade", 14, 4), ("preco_unitario", 18, 2), ("desconto", 7, 4), ("valor_total", 18, 2),
            ("custo_unitario", 18, 2), ("aliq_icms", 7, 4))


def _clean_sales_cte() -> str:
    trimmed = ",\n    ".join(f"{_trim(c)} AS {c}" for c in ("data",) + _DIMENSIONS + _PLAIN)
    stripped = ",\n    ".join(f"{_strip_number(c)} AS {c}" for c, _, _ in _NUMBERS)
    parsed = ",\n    ".join(
        f"CASE WHEN {_missing(c)} THEN NULL ELSE "
        + (f"CASE WHEN pct THEN {_to_decimal(c)} / 100 ELSE {_to_decimal(c)} END" if c == "aliq_icms" else _to_decimal(c))
        + f" END AS {c}__v,\n    {_missing(c)} AS {c}__m"
        for c, _, _ in _NUMBERS
    )
    typed_numbers = ",\n    ".join(
        f"TRY_CAST(round({c}__v, {s}) AS DECIMAL({p},{s})) AS {c}" for c, p, s in _NUMBERS
    )
    dims = ",\n    ".join(
        f"CASE WHEN {_missing(c)} THEN 'N/A' ELSE {'upper(' + c + ')' if c == 'uf' else c} END AS {c}" for c in _DIMENSIONS
    )
    accept = " AND ".join(
        ["(data__m OR data__v IS NOT NULL)"] + [f"({c}__m OR {c} IS NOT NULL)" for c, _, _ in _NUMBERS]
    )
    return f"""
WITH src AS (
  SELECT linha, fraude_confirmada, contains(coalesce(aliq_icms, ''), '%') AS pct,
    {trimmed},
    {stripped}
  FROM vendas_planas
),
parsed AS (
  SELECT *,
    {_missing('data')} AS data__m,
    coalesce(try_strptime(data, '%Y-%m-%d %H:%M:%S'), try_strptime(data, '%Y-%m-%d'), try_strptime(data, '%d/%m/%Y')) AS data__v,
    {parsed}
  FROM src
),
typed AS (
  SELECT linha, data__m, data__v, {", ".join(c + "__m" for c, _, _ in _NUMBERS)},
    CASE WHEN data__m THEN NULL ELSE data__v END AS data,
    pedido,
    {dims},
    ean,
    {typed_numbers},
    forma_pagamento, status, cfop, cst_icms, fraude_confirmada,
    coalesce(regexp_matches(upper(status), 'CANCEL|DENEG|INUTIL'), false) AS void
  FROM parsed
),
clean AS (
  SELECT linha, data, pedido, cliente, cidade, uf, canal, categoria, marca, produto, ean, quantidade,
         preco_unitario, coalesce(desconto, 0)::DECIMAL(7,4) AS desconto, valor_total, custo_unitario,
         forma_pagamento, status, cfop, cst_icms, aliq_icms, fraude_confirmada, void
  FROM typed
  WHERE {accept}
)
"""


# Accepted rows of the sales export, typed the same way as the ingest job.
CLEAN_SALES_CTE = _clean_sales_cte()

_STATES = ("'AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN',"
           "'RO','RR','RS','SC','SE','SP','TO'")

SALES_FILE_INGEST_SQL = CLEAN_SALES_CTE + "SELECT * FROM clean"

SALES_MONTHLY_KPIS_SQL = CLEAN_SALES_CTE + r"""
SELECT CAST(date_trunc('month', data) AS DATE) AS mes,
       CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(18,2)) AS receita_bruta,
       CAST(sum(CASE WHEN void THEN 0 ELSE coalesce(valor_total, 0) END) AS DECIMAL(18,2)) AS receita_liquida,
       CAST(sum(coalesce(valor_total, 0)) - sum(CASE WHEN void THEN 0 ELSE coalesce(valor_total, 0) END) AS DECIMAL(18,2)) AS impacto,
       count(DISTINCT pedido) AS vendas,
       count(*) AS itens,
       CAST(sum(coalesce(valor_total, 0)) AS DOUBLE) / count(DISTINCT pedido) AS ticket,
       CAST(round(sum(coalesce(quantidade, 0) * coalesce(custo_unitario, 0)), 2) AS DECIMAL(20,2)) AS custo,
       CASE WHEN sum(coalesce(valor_total, 0)) > 0
            THEN CAST(sum(coalesce(valor_total, 0)) - round(sum(coalesce(quantidade, 0) * coalesce(custo_unitario, 0)), 2) AS DOUBLE)
                 / CAST(sum(coalesce(valor_total, 0)) AS DOUBLE)
            ELSE 0 END AS margem
FROM clean WHERE data IS NOT NULL
GROUP BY 1
"""

SALES_REVENUE_BY_STATE_SQL = CLEAN_SALES_CTE + f"""
SELECT uf, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita, count(*) AS linhas
FROM clean
WHERE uf IN ({_STATES})
GROUP BY uf
"""

_PLACES = ", ".join(f"('{uf}', {lat}::DOUBLE, {lon}::DOUBLE)" for uf, (lat, lon) in STATE_CENTRES.items())

REVENUE_BY_STATE_MAP_SQL = CLEAN_SALES_CTE + f"""
, by_state AS (SELECT uf, sum(coalesce(valor_total, 0)) AS receita FROM clean GROUP BY uf)
SELECT uf, CAST(receita AS DECIMAL(20,2)) AS receita, CAST(receita AS DOUBLE) / CAST(sum(receita) OVER () AS DOUBLE) AS share, lat, lon
FROM by_state JOIN (VALUES {_PLACES}) AS places(uf, lat, lon) USING (uf)
"""

SALES_FISCAL_SUMMARY_SQL = CLEAN_SALES_CTE + r"""
SELECT nullif(cfop, '') AS cfop, uf, nullif(cst_icms, '') AS cst_icms,
       CAST(sum(valor_total) AS DECIMAL(20,2)) AS valor, count(*) AS linhas
FROM clean GROUP BY ALL
"""

SALES_TOP_PRODUCTS_SQL = CLEAN_SALES_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY receita DESC, produto) AS INTEGER) AS posicao, produto, receita
FROM (SELECT produto, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita FROM clean GROUP BY produto)
QUALIFY posicao <= 10
"""

_LINE_MARGIN_CTE = r""",
margins AS (
  SELECT linha, valor_total, aliq_icms,
         CAST(round(quantidade * custo_unitario, 2) AS DECIMAL(18,2)) AS custo_total,
         CAST(valor_total - round(quantidade * custo_unitario, 2) AS DECIMAL(18,2)) AS lucro
  FROM clean
),
margins2 AS (
  SELECT *, CASE WHEN lucro IS NULL OR valor_total IS NULL THEN NULL
                 WHEN valor_total <= 0 THEN 0.0
                 ELSE CAST(lucro AS DOUBLE) / CAST(valor_total AS DOUBLE) END AS margem
  FROM margins
)
"""

SALES_LINE_MARGIN_SQL = CLEAN_SALES_CTE + _LINE_MARGIN_CTE + "SELECT linha, custo_total, lucro, margem FROM margins2"

SALES_TEXT_SEARCH_SQL = CLEAN_SALES_CTE + r"""
SELECT linha FROM clean
WHERE contains(lower(produto), 'cabo usb') OR contains(lower(categoria), 'cabo usb') OR contains(lower(marca), 'cabo usb')
   OR contains(lower(cliente), 'cabo usb') OR contains(lower(pedido), 'cabo usb')
"""

SALES_OVERVIEW_SQL = CLEAN_SALES_CTE + _LINE_MARGIN_CTE + r"""
SELECT count(*) AS linhas,
       CAST(sum(coalesce(c.valor_total, 0)) AS DECIMAL(20,2)) AS receita,
       CAST(sum(coalesce(c.quantidade, 0)) AS DECIMAL(20,4)) AS unidades,
       CAST(sum(coalesce(m.lucro, 0)) AS DECIMAL(20,2)) AS lucro,
       CAST(sum(coalesce(round(c.valor_total * c.aliq_icms, 2), 0)) AS DECIMAL(20,2)) AS imposto,
       count(DISTINCT c.pedido) AS pedidos, count(DISTINCT c.produto) AS produtos, count(DISTINCT c.cliente) AS clientes,
       CAST(sum(coalesce(c.valor_total, 0)) AS DOUBLE) / count(*) AS ticket_linha,
       CAST(sum(coalesce(c.valor_total, 0)) AS DOUBLE) / count(DISTINCT c.pedido) AS ticket_pedido,
       CASE WHEN sum(coalesce(c.valor_total, 0)) > 0
            THEN CAST(sum(coalesce(m.lucro, 0)) AS DOUBLE) / CAST(sum(coalesce(c.valor_total, 0)) AS DOUBLE) ELSE 0 END
         AS margem_ponderada,
       avg(m.margem) AS margem_media
FROM clean c JOIN margins2 m USING (linha)
"""

REVENUE_SHARE_BY_CHANNEL_SQL = CLEAN_SALES_CTE + r"""
, per AS (SELECT canal, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita FROM clean GROUP BY canal)
SELECT canal, receita,
       CASE WHEN sum(receita) OVER () > 0 THEN CAST(receita AS DOUBLE) / CAST(sum(receita) OVER () AS DOUBLE) ELSE 0 END AS share,
       CAST(row_number() OVER (ORDER BY receita DESC, canal) AS INTEGER) AS posicao
FROM per
"""

REVENUE_SERIES_WEEKLY_SQL = CLEAN_SALES_CTE + r"""
SELECT CAST(date_trunc('week', data) AS DATE) AS semana,
       CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS bruta,
       CAST(sum(CASE WHEN void THEN 0 ELSE coalesce(valor_total, 0) END) AS DECIMAL(20,2)) AS liquida
FROM clean WHERE data IS NOT NULL GROUP BY 1
"""

REVENUE_BY_WEEKDAY_SQL = CLEAN_SALES_CTE + r"""
SELECT dayname(data) AS dia, CAST(isodow(data) AS INTEGER) AS ordem,
       CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita
FROM clean WHERE data IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_SCORECARD_SQL = CLEAN_SALES_CTE + r"""
SELECT produto, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita,
       CAST(sum(coalesce(quantidade, 0)) AS DECIMAL(20,4)) AS unidades,
       avg(CAST(valor_total AS DOUBLE)) AS valor_medio, count(DISTINCT pedido) AS pedidos
FROM clean GROUP BY produto
"""

MARGIN_BY_CATEGORY_SQL = CLEAN_SALES_CTE + r"""
, per AS (
  SELECT categoria, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita,
         CAST(sum(coalesce(quantidade, 0) * coalesce(custo_unitario, 0)) AS DECIMAL(24,4)) AS custo
  FROM clean GROUP BY categoria
)
SELECT categoria, receita, custo, CAST(receita - custo AS DECIMAL(24,4)) AS lucro,
       CAST(receita - custo AS DOUBLE) / CASE WHEN receita = 0 THEN 1 ELSE CAST(receita AS DOUBLE) END AS margem
FROM per
"""

REVENUE_HIERARCHY_SQL = CLEAN_SALES_CTE + r"""
SELECT CAST(3 - grouping(categoria) - grouping(marca) - grouping(produto) AS INTEGER) AS nivel,
       categoria, marca, produto, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita
FROM clean GROUP BY GROUPING SETS ((categoria, marca, produto), (categoria, marca), (categoria), ())
"""

PERIOD_COMPARISON_SQL = CLEAN_SALES_CTE + r"""
, tagged AS (
  SELECT *, CASE WHEN CAST(data AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' THEN 'atual'
                 WHEN CAST(data AS DATE) BETWEEN DATE '2025-07-01' - INTERVAL 184 DAY AND DATE '2025-06-30' THEN 'anterior' END AS periodo
  FROM clean WHERE data IS NOT NULL
),
m AS (
  SELECT p.periodo,
         CAST(coalesce(sum(coalesce(t.valor_total, 0)), 0) AS DOUBLE) AS receita,
         CAST(count(DISTINCT t.pedido) AS DOUBLE) AS pedidos,
         CAST(coalesce(sum(coalesce(t.quantidade, 0)), 0) AS DOUBLE) AS unidades
  FROM (VALUES ('atual'), ('anterior')) p(periodo) LEFT JOIN tagged t ON t.periodo = p.periodo
  GROUP BY p.periodo
),
m2 AS (SELECT *, CASE WHEN pedidos > 0 THEN receita / pedidos ELSE 0 END AS ticket FROM m),
long AS (
  UNPIVOT m2 ON receita, pedidos, unidades, ticket INTO NAME metrica VALUE valor
),
wide AS (
  SELECT metrica, max(valor) FILTER (WHERE periodo = 'atual') AS atual, max(valor) FILTER (WHERE periodo = 'anterior') AS anterior
  FROM long GROUP BY metrica
)
SELECT metrica, atual, anterior,
       CASE WHEN anterior = 0 THEN CASE WHEN atual = 0 THEN 0.0 ELSE 1.0 END ELSE (atual - anterior) / anterior END AS variacao
FROM wide
"""

_OVERALL_KPIS = r"""
, k AS (
  SELECT CAST(sum(CASE WHEN void THEN 0 ELSE coalesce(valor_total, 0) END) AS DOUBLE) AS receita_liquida,
         CASE WHEN sum(coalesce(valor_total, 0)) > 0
              THEN CAST(sum(coalesce(valor_total, 0)) - round(sum(coalesce(quantidade, 0) * coalesce(custo_unitario, 0)), 2) AS DOUBLE)
                   / CAST(sum(coalesce(valor_total, 0)) AS DOUBLE) ELSE 0 END AS margem,
         CAST(sum(coalesce(valor_total, 0)) AS DOUBLE) / count(DISTINCT pedido) AS ticket,
         CAST(count(DISTINCT pedido) AS DOUBLE) AS vendas,
         CAST(sum(coalesce(valor_total, 0)) - sum(CASE WHEN void THEN 0 ELSE coalesce(valor_total, 0) END) AS DOUBLE) AS impacto
  FROM clean {where}
)
"""

GOAL_ATTAINMENT_SQL = CLEAN_SALES_CTE + _OVERALL_KPIS.format(where="WHERE data IS NOT NULL") + r"""
, g(metrica, meta) AS (VALUES ('receita_liquida', 300000.0::DOUBLE), ('margem', 0.20::DOUBLE), ('ticket', 450.0::DOUBLE), ('vendas', 1000.0::DOUBLE)),
a AS (UNPIVOT (SELECT receita_liquida, margem, ticket, vendas FROM k) ON receita_liquida, margem, ticket, vendas INTO NAME metrica VALUE atual)
SELECT a.metrica, a.atual, g.meta, CASE WHEN g.meta <= 0 THEN 0.0 ELSE a.atual / g.meta END AS razao,
       CASE WHEN g.meta <= 0 THEN 'neutro' WHEN a.atual / g.meta >= 1 THEN 'verde'
            WHEN a.atual / g.meta >= 0.90 THEN 'amarelo' ELSE 'vermelho' END AS status
FROM a JOIN g USING (metrica)
"""

FACET_VALUES_SQL = CLEAN_SALES_CTE + r"""
SELECT DISTINCT 'categoria' AS dimensao, NULL AS pai, categoria AS valor FROM clean WHERE categoria IS NOT NULL
UNION ALL SELECT DISTINCT 'marca', categoria, marca FROM clean WHERE marca IS NOT NULL
UNION ALL SELECT DISTINCT 'produto', marca, produto FROM clean WHERE produto IS NOT NULL
UNION ALL SELECT 'data_min', NULL, strftime(min(data), '%Y-%m-%d') FROM clean HAVING min(data) IS NOT NULL
UNION ALL SELECT 'data_max', NULL, strftime(max(data), '%Y-%m-%d') FROM clean HAVING max(data) IS NOT NULL
"""

COLUMN_STATS_SQL = CLEAN_SALES_CTE + r"""
, long AS (
  SELECT 'quantidade' AS coluna, CAST(quantidade AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'preco_unitario', CAST(preco_unitario AS DOUBLE) FROM clean
  UNION ALL SELECT 'valor_total', CAST(valor_total AS DOUBLE) FROM clean
  UNION ALL SELECT 'custo_unitario', CAST(custo_unitario AS DOUBLE) FROM clean
),
s AS (SELECT coluna, avg(v) AS media, max(v) AS maximo, min(v) AS minimo FROM long GROUP BY coluna)
SELECT coluna, 'media' AS metrica, media AS valor FROM s
UNION ALL SELECT coluna, 'maximo', maximo FROM s
UNION ALL SELECT coluna, 'minimo', minimo FROM s
"""

_ABC_CTE = r"""
, per AS (SELECT produto, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita FROM clean GROUP BY produto),
ranked AS (
  SELECT produto, receita, row_number() OVER (ORDER BY receita DESC, produto) AS posicao,
         sum(receita) OVER () AS total,
         sum(receita) OVER (ORDER BY receita DESC, produto ROWS UNBOUNDED PRECEDING) AS acum_valor
  FROM per
),
abc AS (
  SELECT produto, receita, posicao,
         CASE WHEN total > 0 THEN CAST(receita AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END AS share,
         CASE WHEN total > 0 THEN CAST(acum_valor AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END AS acumulado,
         CASE WHEN total <= 0 THEN 'A' WHEN acum_valor <= 0.80 * total THEN 'A'
              WHEN acum_valor <= 0.95 * total THEN 'B' ELSE 'C' END AS classe
  FROM ranked
)
"""

ABC_CURVE_SQL = CLEAN_SALES_CTE + _ABC_CTE + "SELECT produto, receita, posicao, share, acumulado, classe FROM abc"

ABC_SUMMARY_SQL = CLEAN_SALES_CTE + _ABC_CTE + r"""
SELECT classe, CAST(sum(receita) AS DECIMAL(20,2)) AS receita, sum(share) AS share, count(*) AS produtos
FROM abc GROUP BY classe
"""

MOVING_AVERAGE_DAILY_SQL = CLEAN_SALES_CTE + r"""
, d AS (SELECT CAST(data AS DATE) AS dia, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(20,2)) AS receita
        FROM clean WHERE data IS NOT NULL GROUP BY 1)
SELECT dia, receita, avg(CAST(receita AS DOUBLE)) OVER (ORDER BY dia ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS media_7
FROM d
"""

MONTHLY_NET_CHANGE_SQL = "WITH kpis AS (" + SALES_MONTHLY_KPIS_SQL.replace("\n", "\n  ") + r""")
, l AS (SELECT mes, receita_liquida AS liquida, lag(receita_liquida) OVER (ORDER BY mes) AS anterior FROM kpis)
SELECT mes, liquida, anterior, CAST(liquida - anterior AS DECIMAL(18,2)) AS variacao,
       CASE WHEN anterior IS NULL OR anterior = 0 THEN NULL ELSE CAST(liquida - anterior AS DOUBLE) / CAST(anterior AS DOUBLE) END AS variacao_rel,
       CASE WHEN anterior IS NULL THEN NULL ELSE liquida - anterior >= 0 END AS sobe
FROM l
"""

DAILY_PERIOD_ALIGNMENT_SQL = CLEAN_SALES_CTE + r"""
, d AS (SELECT CAST(data AS DATE) AS dia, sum(coalesce(valor_total, 0)) AS receita FROM clean WHERE data IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(x AS DATE) AS dia FROM range(DATE '2025-11-01', DATE '2025-12-01', INTERVAL 1 DAY) t(x))
SELECT days.dia, CAST(coalesce(a.receita, 0) AS DECIMAL(20,2)) AS atual,
       CAST(days.dia - INTERVAL 30 DAY AS DATE) AS dia_anterior, CAST(coalesce(b.receita, 0) AS DECIMAL(20,2)) AS anterior
FROM days LEFT JOIN d a ON a.dia = days.dia LEFT JOIN d b ON b.dia = CAST(days.dia - INTERVAL 30 DAY AS DATE)
"""

SALES_PAGE_SQL = CLEAN_SALES_CTE + r"""
, o AS (SELECT row_number() OVER (ORDER BY linha) AS posicao, linha, count(*) OVER () AS n FROM clean)
SELECT posicao, linha FROM o
WHERE posicao > 200 * (least(greatest(3, 1), greatest(CAST(ceil(n / 200.0) AS BIGINT), 1)) - 1)
  AND posicao <= 200 * least(greatest(3, 1), greatest(CAST(ceil(n / 200.0) AS BIGINT), 1))
"""

SALES_NET_AND_TAX_SQL = CLEAN_SALES_CTE + r"""
SELECT linha,
       CAST(round(CAST(preco_unitario AS DECIMAL(38,10)) * quantidade * (1 - desconto), 2) AS DECIMAL(18,2)) AS liquido,
       CAST(round(CAST(preco_unitario AS DECIMAL(38,10)) * quantidade * (1 - desconto) * aliq_icms, 2) AS DECIMAL(18,2)) AS imposto
FROM clean
"""

SALE_LABELS_SQL = CLEAN_SALES_CTE + r"""
SELECT linha, CASE WHEN coalesce(valor_total > 2500, false) THEN 1 ELSE 0 END AS alto_valor,
       CASE WHEN coalesce(desconto >= 0.10 AND contains(lower(forma_pagamento), 'boleto') AND valor_total >= 2000, false)
            THEN 1 ELSE 0 END AS fraude_simulada
FROM clean
"""

DUPLICATE_SALE_LINES_SQL = CLEAN_SALES_CTE + r"""
SELECT linha, count(*) OVER (PARTITION BY produto, CAST(data AS DATE)) AS repeticoes FROM clean
QUALIFY repeticoes >= 2
"""

_OUTLIER_CTE = r"""
, fence AS (
  SELECT quantile_cont(CAST(preco_unitario AS DOUBLE), 0.75)
         + 1.5 * (quantile_cont(CAST(preco_unitario AS DOUBLE), 0.75) - quantile_cont(CAST(preco_unitario AS DOUBLE), 0.25)) AS limite
  FROM clean WHERE preco_unitario IS NOT NULL
),
outliers AS (SELECT linha, preco_unitario, limite FROM clean, fence WHERE preco_unitario > limite)
"""

PRICE_OUTLIERS_SQL = CLEAN_SALES_CTE + _OUTLIER_CTE + "SELECT * FROM outliers"

_ALERTS_CTE = r"""
, eans AS (SELECT trim(ean) AS e FROM clean WHERE ean IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
alerts AS (
  SELECT linha, 'STATUS_CANCEL_DENEG' AS alerta FROM clean WHERE regexp_matches(upper(status), 'CANCEL|DENEG')
  UNION ALL SELECT linha, 'EAN_INVALIDO_LEN' FROM clean WHERE ean IS NULL OR length(trim(ean)) <> 13
  UNION ALL SELECT linha, 'EAN_DUPLICADO' FROM clean WHERE trim(ean) IN (SELECT e FROM eans)
  UNION ALL SELECT linha, 'OUTLIER_PRECO_UNITARIO' FROM outliers
)
"""

SALES_ALERTS_SQL = CLEAN_SALES_CTE + _OUTLIER_CTE + _ALERTS_CTE + "SELECT * FROM alerts"

QUALITY_SUMMARY_SQL = CLEAN_SALES_CTE + _OUTLIER_CTE + _ALERTS_CTE + r"""
SELECT count(*) AS linhas, CAST(23 AS INTEGER) AS colunas,
       (SELECT count(*) FROM alerts WHERE alerta = 'EAN_INVALIDO_LEN') AS ean_tamanho,
       (SELECT count(*) FROM alerts WHERE alerta = 'EAN_DUPLICADO') AS ean_repetido,
       (SELECT count(*) FROM outliers) AS outliers,
       count(*) FILTER (WHERE void) AS void,
       count(*) FILTER (WHERE cfop IS NULL OR cfop = '') AS sem_cfop,
       count(*) FILTER (WHERE cst_icms IS NULL OR cst_icms = '') AS sem_cst,
       count(*) FILTER (WHERE aliq_icms IS NULL OR aliq_icms = 0) AS icms_zero,
       count(*) FILTER (WHERE quantidade < 0) AS qtd_negativa,
       count(*) FILTER (WHERE valor_total <= 0) AS total_nao_positivo
FROM clean
"""

COMPARE_LAST_MONTHS_SQL = "WITH kpis AS (" + SALES_MONTHLY_KPIS_SQL.replace("\n", "\n  ") + "), cleanm AS (" + \
    CLEAN_SALES_CTE + r"""SELECT DISTINCT CAST(date_trunc('month', data) AS DATE) AS mes FROM clean WHERE data IS NOT NULL AND NOT void)
, last2 AS (SELECT mes, row_number() OVER (ORDER BY mes DESC) AS r FROM cleanm QUALIFY r <= 2),
k AS (SELECT l.r, CAST(k.receita_liquida AS DOUBLE) AS receita_liquida, k.ticket, CAST(k.vendas AS DOUBLE) AS vendas, k.margem
      FROM last2 l JOIN kpis k USING (mes)),
long AS (UNPIVOT k ON receita_liquida, ticket, vendas, margem INTO NAME metrica VALUE v),
metrics(metrica) AS (VALUES ('receita_liquida'), ('ticket'), ('vendas'), ('margem')),
w AS (
  SELECT m.metrica, max(v) FILTER (WHERE r = 1) AS atual,
         CASE WHEN (SELECT count(*) FROM last2) >= 2 THEN max(v) FILTER (WHERE r = 2) END AS anterior
  FROM metrics m LEFT JOIN long USING (metrica) GROUP BY m.metrica
)
SELECT metrica, atual, anterior, atual - anterior AS delta,
       CASE WHEN anterior = 0 THEN NULL ELSE (atual - anterior) / anterior END AS delta_rel
FROM w
"""

SALES_INSIGHTS_SQL = CLEAN_SALES_CTE + _OVERALL_KPIS.format(where="") + r"""
, tot AS (SELECT sum(coalesce(valor_total, 0)) AS total FROM clean),
tops AS (
  SELECT 'produto' AS insight, produto AS chave, sum(coalesce(valor_total, 0)) AS receita FROM clean GROUP BY produto
  UNION ALL SELECT 'canal', canal, sum(coalesce(valor_total, 0)) FROM clean GROUP BY canal
  UNION ALL SELECT 'categoria', categoria, sum(coalesce(valor_total, 0)) FROM clean GROUP BY categoria
),
best AS (
  SELECT insight, chave, CASE WHEN total > 0 THEN CAST(receita AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END AS valor
  FROM tops, tot QUALIFY row_number() OVER (PARTITION BY insight ORDER BY receita DESC, chave) = 1
)
SELECT insight, chave, valor,
       CASE insight WHEN 'produto' THEN valor > 0.25 WHEN 'canal' THEN valor > 0.60 ELSE false END AS alerta
FROM best
UNION ALL SELECT 'margem', NULL, margem, margem < 0.10 OR margem > 0.30 FROM k
UNION ALL SELECT 'impacto', NULL, impacto, impacto > 0 FROM k
"""

ROLLING_ACTIVE_CUSTOMERS_SQL = CLEAN_SALES_CTE + """
, dias AS (SELECT DISTINCT CAST(data AS DATE) AS dia FROM clean WHERE data IS NOT NULL)
SELECT dia, janela, count(DISTINCT cliente) AS clientes, count(DISTINCT pedido) AS pedidos
FROM dias, (SELECT unnest([7, 30, 90]) AS janela) w, clean
WHERE CAST(data AS DATE) BETWEEN dia - CAST(janela - 1 AS INTEGER) AND dia GROUP BY dia, janela
"""
