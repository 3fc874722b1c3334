"""Cross-check SQL (DuckDB dialect) for the catalog, people and movement jobs.

Each constant reads the raw tables registered as views under their own names
(``produtos``, ``produtos_lote``, ``pessoas``, ``movimentos``, ``municipios``)
and states the result of the job of the same name, written independently of
the DataFrame code, so tests can compare the two.
"""

from __future__ import annotations

# The 27 Brazilian state codes.
_STATES = ("'AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN',"
           "'RO','RR','RS','SC','SE','SP','TO'")


def _blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '')"


def _ean_body(col: str) -> str:
    """Trimmed EAN without a trailing '.0'."""
    return f"regexp_replace(trim({col}), '\\.0$', '')"


def _gtin_ok(e: str) -> str:
    """Length 8, 12, 13 or 14, all digits, and a valid mod-10 check digit."""
    body = f"substr({e}, 1, length({e}) - 1)"
    weighted = (f"list_sum(list_transform(range(length({body})), "
                f"lambda i: CAST(substr({body}, length({body}) - i, 1) AS INTEGER) * CASE WHEN i % 2 = 0 THEN 3 ELSE 1 END))")
    return (f"(regexp_full_match({e}, '[0-9]+') AND length({e}) IN (8, 12, 13, 14) "
            f"AND (10 - {weighted} % 10) % 10 = CAST(right({e}, 1) AS INTEGER))")


CATALOG_VALIDATION_CTE = f"""
WITH checked AS (
  SELECT id, ativo, preco_venda, cst_csosn,
    list_filter([
      CASE WHEN {_blank('categoria')} THEN 'categoria' END,
      CASE WHEN {_blank('descricao')} THEN 'descricao' END,
      CASE WHEN {_blank('unidade')} THEN 'unidade' END,
      CASE WHEN estoque < 0 THEN 'estoque' END,
      CASE WHEN preco_venda IS NULL OR preco_venda < 0 THEN 'preco' END,
      CASE WHEN NOT coalesce(regexp_full_match(trim(ncm), '[0-9]{{8}}'), false) THEN 'ncm' END,
      CASE WHEN NOT {_blank('ean')} AND NOT coalesce({_gtin_ok(_ean_body('ean'))}, false) THEN 'ean' END
    ], lambda x: x IS NOT NULL) AS erros,
    list_filter([
      CASE WHEN {_blank('ean')} THEN 'sem_ean' END,
      CASE WHEN NOT {_blank('cfop')} AND NOT regexp_full_match(trim(cfop), '[0-9]{{4}}') THEN 'cfop' END
    ], lambda x: x IS NOT NULL) AS avisos
  FROM produtos
)
"""

CATALOG_VALIDATION_SQL = CATALOG_VALIDATION_CTE + "SELECT id, erros, avisos, len(erros) = 0 AS valido FROM checked"

PRODUCT_FORM_VALIDATION_SQL = CATALOG_VALIDATION_CTE + r"""
, cest AS (SELECT id, length(regexp_replace(coalesce(cest, ''), '[^0-9]', '', 'g')) AS digits FROM produtos)
SELECT id, CASE WHEN digits IN (0, 7) THEN erros ELSE list_append(erros, 'cest') END AS erros,
       CASE WHEN digits = 0 THEN list_append(avisos, 'sem_cest') ELSE avisos END AS avisos,
       len(erros) = 0 AND digits IN (0, 7) AS valido
FROM checked JOIN cest USING (id)
"""

CATALOG_ISSUE_COUNTS_SQL = CATALOG_VALIDATION_CTE + r"""
, c AS (
  SELECT count(*) FILTER (WHERE list_contains(erros, 'ncm')) AS ncm_invalido,
         count(*) FILTER (WHERE list_contains(erros, 'ean')) AS gtin_invalido,
         count(*) FILTER (WHERE list_contains(avisos, 'cfop')) AS cfop_invalido,
         count(*) FILTER (WHERE cst_csosn IS NULL OR trim(cst_csosn) = '') AS sem_cst,
         count(*) FILTER (WHERE preco_venda IS NULL OR preco_venda <= 0) AS preco_nao_positivo,
         count(*) AS total, count(*) FILTER (WHERE ativo) AS ativos
  FROM checked
)
SELECT ncm_invalido, gtin_invalido, cfop_invalido, sem_cst, preco_nao_positivo,
       ncm_invalido + gtin_invalido + cfop_invalido + sem_cst + preco_nao_positivo AS problemas,
       total, ativos, total - ativos AS inativos
FROM c
"""


def _normalized(col: str, width: int | None) -> str:
    digits = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    padded = digits if width is None else (
        f"CASE WHEN length({digits}) >= {width} THEN {digits} ELSE lpad({digits}, {width}, '0') END")
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN trim({col}) = '' THEN {col} ELSE {padded} END"


FISCAL_CODE_NORMALIZATION_SQL = f"""
SELECT id, {_normalized('ncm', 8)} AS ncm, {_normalized('cest', 7)} AS cest,
       {_normalized("regexp_replace(ean, '\\.0$', '')", None)} AS ean
FROM produtos
"""

INVENTORY_VALUE_SQL = r"""
SELECT count(*) AS produtos,
       count(*) FILTER (WHERE ativo) AS ativos,
       CAST(coalesce(sum(CASE WHEN ativo THEN coalesce(preco_venda, 0) * estoque END), 0) AS DECIMAL(38,2)) AS valor
FROM produtos
"""

LOW_STOCK_SQL = r"""
SELECT row_number() OVER (ORDER BY estoque, id) AS posicao, id, sku, estoque
FROM produtos WHERE ativo AND estoque <= 5
"""

SKU_SET_RECONCILIATION_SQL = r"""
WITH a AS (SELECT DISTINCT upper(trim(sku)) AS sku FROM produtos WHERE trim(coalesce(sku, '')) <> ''),
b AS (SELECT DISTINCT upper(trim(sku)) AS sku FROM produtos_lote WHERE trim(coalesce(sku, '')) <> '')
SELECT coalesce(a.sku, b.sku) AS sku, a.sku IS NOT NULL AS no_catalogo, b.sku IS NOT NULL AS no_lote
FROM a FULL OUTER JOIN b ON a.sku = b.sku
"""

CATALOG_FACET_SEARCH_SQL = r"""
SELECT id FROM produtos
WHERE ativo AND tipo = 'Bem'
  AND contains(lower(concat_ws(' ', coalesce(sku, ''), coalesce(descricao, ''), coalesce(categoria, ''), coalesce(marca, ''),
                               coalesce(ncm, ''), coalesce(ean, ''), coalesce(fornecedor, ''))), 'usb')
"""

CATALOG_FACET_COUNTS_SQL = r"""
WITH found AS (
  SELECT coalesce(trim(tipo), '') AS tipo, coalesce(trim(categoria), '') AS categoria, coalesce(trim(marca), '') AS marca,
         coalesce(trim(categoria), '') IN ('Eletrônicos', 'Informática') AS ticked
  FROM produtos
  WHERE contains(lower(concat_ws(' ', coalesce(sku, ''), coalesce(descricao, ''), coalesce(categoria, ''), coalesce(marca, ''),
                                 coalesce(ncm, ''), coalesce(ean, ''), coalesce(fornecedor, ''))), 'cabo')
)
SELECT 'tipo' AS faceta, tipo AS valor, count(*) AS produtos, false AS escolhido FROM found WHERE ticked GROUP BY tipo
UNION ALL SELECT 'marca', marca, count(*), false FROM found WHERE ticked GROUP BY marca
UNION ALL SELECT 'categoria', categoria, count(*), bool_and(ticked) FROM found GROUP BY categoria
"""


def _field_score(field: str, value: str) -> str:
    f = f"lower(trim({field}))"
    return (f"CASE WHEN {f} = '{value}' THEN 60 WHEN starts_with({f}, '{value}') THEN 55 "
            f"WHEN contains({f}, '{value}') THEN 35 END")


_TERM_TEXT = ("lower(concat_ws(' ', CAST(id AS VARCHAR), coalesce(sku, ''), coalesce(descricao, ''), coalesce(ncm, ''), "
              "coalesce(ean, ''), coalesce(marca, ''), coalesce(categoria, '')))")

PRODUCT_SEARCH_RANKING_SQL = f"""
WITH scored AS (
  SELECT 1 AS busca, id, {_field_score('marca', 'vexon')} + {_field_score('categoria', 'eletrônicos')} AS score FROM produtos
  UNION ALL
  SELECT 2, id, CASE WHEN contains({_TERM_TEXT}, 'cabo') THEN 12 END FROM produtos
  UNION ALL
  SELECT 3, id, CASE WHEN ativo THEN 20 END + {_field_score('descricao', 'fone')} FROM produtos
)
SELECT busca, CAST(row_number() OVER (PARTITION BY busca ORDER BY score DESC, id) AS INTEGER) AS posicao, id, CAST(score AS INTEGER) AS score
FROM scored WHERE score IS NOT NULL QUALIFY posicao <= 20
"""

CATALOG_BULK_TOGGLE_SQL = r"""
WITH sel AS (SELECT id, coalesce(ativo, false) AS ativo FROM produtos WHERE trim(categoria) = 'Brinquedos'),
d AS (SELECT count(*) FILTER (WHERE ativo) * 2 >= count(*) AS deactivate FROM sel)
SELECT id, NOT deactivate AS ativo,
       CASE WHEN deactivate THEN TIMESTAMP '2026-01-01 00:00:00' END AS inativado_at
FROM sel, d
"""

CATALOG_FLAGS_BY_USE_SQL = r"""
SELECT id, NOT coalesce(ativo, false) AS ativo, CASE WHEN ativo THEN TIMESTAMP '2026-01-01 00:00:00' END AS inativado_at
FROM produtos p
WHERE coalesce(ativo, false) <> EXISTS (SELECT 1 FROM movimentos m WHERE m.product_id = p.id)
"""

PRODUCT_DELETE_CASCADE_SQL = r"""
SELECT p.id, count(m.product_id) AS movimentos
FROM produtos p LEFT JOIN movimentos m ON m.product_id = p.id
WHERE p.ativo = false GROUP BY p.id
"""

STATE_CODE_AUDIT_SQL = f"""
SELECT id, uf AS uf_original,
       CASE WHEN upper(trim(uf)) IN ({_STATES}) THEN upper(trim(uf)) END AS uf_corrigida,
       coalesce(upper(trim(uf)) IN ({_STATES}), false) AS corrigido
FROM pessoas
WHERE ativo AND (uf IS NULL OR uf NOT IN ({_STATES}))
"""

PERSON_DOMAIN_CLEANING_SQL = f"""
SELECT id,
       CASE WHEN upper(trim(tipo)) IN ('C', 'F', 'A') THEN upper(trim(tipo)) ELSE 'C' END AS tipo,
       CAST(CASE WHEN ind_ie_dest IN (1, 2, 9) THEN ind_ie_dest ELSE 9 END AS INTEGER) AS ind_ie_dest,
       CASE WHEN upper(trim(uf)) IN ({_STATES}) THEN upper(trim(uf)) END AS uf,
       regexp_replace(documento, '[^0-9]', '', 'g') AS documento
FROM pessoas
"""

_SKU_PREFIX = ("left(regexp_replace(upper(trim(categoria)), '[^A-Z0-9]', '', 'g'), 6)")

SKU_ASSIGNMENT_SQL = f"""
WITH catalog_max AS (
  SELECT regexp_extract(upper(trim(sku)), '^([A-Z0-9]+)-([0-9]+)$', 1) AS prefix,
         max(CAST(regexp_extract(upper(trim(sku)), '^([A-Z0-9]+)-([0-9]+)$', 2) AS HUGEINT)) AS top
  FROM produtos WHERE regexp_full_match(upper(trim(sku)), '[A-Z0-9]+-[0-9]+') GROUP BY 1
),
events AS (
  SELECT linha, {_SKU_PREFIX} AS prefix, NULL AS explicit, true AS blank
  FROM produtos_lote WHERE trim(coalesce(sku, '')) = ''
  UNION ALL
  SELECT linha, regexp_extract(upper(trim(sku)), '^([A-Z0-9]+)-([0-9]+)$', 1),
         CAST(regexp_extract(upper(trim(sku)), '^([A-Z0-9]+)-([0-9]+)$', 2) AS HUGEINT), false
  FROM produtos_lote WHERE regexp_full_match(upper(trim(sku)), '[A-Z0-9]+-[0-9]+')
),
counted AS (
  SELECT *, sum(CASE WHEN blank THEN 1 ELSE 0 END) OVER (PARTITION BY prefix ORDER BY linha ROWS UNBOUNDED PRECEDING) AS blanks
  FROM events WHERE prefix <> ''
),
running AS (
  SELECT c.*, greatest(coalesce(m.top, 0),
                       coalesce(max(CASE WHEN NOT blank THEN explicit - blanks END)
                                  OVER (PARTITION BY c.prefix ORDER BY linha ROWS UNBOUNDED PRECEDING), 0)) AS best
  FROM counted c LEFT JOIN catalog_max m ON m.prefix = c.prefix
)
SELECT linha, prefix || '-' || lpad(CAST(best + blanks AS VARCHAR), 6, '0') AS sku FROM running WHERE blank
UNION ALL
SELECT linha, NULL FROM produtos_lote WHERE trim(coalesce(sku, '')) = '' AND {_SKU_PREFIX} = ''
"""

# Movement type folded to Entrada, Saída or Ajuste (NULL otherwise).
_MOV_TYPE = ("CASE upper(strip_accents(trim(mov_type))) WHEN 'ENTRADA' THEN 'Entrada' WHEN 'SAIDA' THEN 'Saída' "
             "WHEN 'AJUSTE' THEN 'Ajuste' END")

MOVEMENTS_CTE = f"""
WITH mov AS (SELECT DISTINCT ON (id) *, {_MOV_TYPE} AS tipo FROM movimentos),
joined AS (
  SELECT m.*, p.id AS pid, p.tipo AS ptipo, p.sku AS psku, p.descricao AS pdesc, p.fornecedor AS pforn,
         p.cbs_rate AS p_cbs, p.ibs_rate AS p_ibs, p.iss_rate AS p_iss
  FROM mov m LEFT JOIN produtos p ON p.id = m.product_id
)
"""

MOVEMENT_VALIDATION_SQL = MOVEMENTS_CTE + f"""
, v AS (
  SELECT id, list_filter([
      CASE WHEN pid IS NULL THEN 'produto' END,
      CASE WHEN tipo IS NULL THEN 'tipo' END,
      CASE WHEN (trim(coalesce(dest_uf, '')) <> '' AND upper(trim(dest_uf)) NOT IN ({_STATES}))
                OR (trim(coalesce(dest_uf, '')) = '' AND tipo = 'Saída') THEN 'uf' END,
      CASE WHEN trim(coalesce(dest_city, '')) = '' AND tipo = 'Saída' THEN 'cidade' END,
      CASE WHEN (tipo IN ('Entrada', 'Saída') AND qty <= 0) OR (tipo = 'Ajuste' AND qty < 0) THEN 'quantidade' END
    ], lambda x: x IS NOT NULL) AS erros
  FROM joined
)
SELECT id, erros, len(erros) = 0 AS valido FROM v
"""

CFOP_SUGGESTION_SQL = MOVEMENTS_CTE + r"""
, n AS (
  SELECT id, cfop, coalesce(ptipo = 'Serviço', false) AS servico,
         CASE WHEN upper(trim(coalesce(dest_uf, ''))) = 'SP' THEN '5' ELSE '6' END AS prefixo,
         CASE WHEN trim(coalesce(natureza, '')) = ''
              THEN CASE WHEN coalesce(ptipo = 'Serviço', false) THEN 'Prestação de serviço' ELSE 'Venda de mercadoria' END
              ELSE trim(natureza) END AS nat
  FROM joined
)
SELECT id,
       CASE WHEN trim(coalesce(cfop, '')) <> '' THEN trim(cfop)
            ELSE prefixo || CASE WHEN servico THEN CASE nat WHEN 'Prestação de serviço' THEN '933' WHEN 'Devolução' THEN '202' ELSE '949' END
                                 ELSE CASE nat WHEN 'Venda de mercadoria' THEN '102' WHEN 'Transferência' THEN '152'
                                               WHEN 'Devolução' THEN '202' WHEN 'Bonificação/Brinde' THEN '910'
                                               WHEN 'Ajuste/Inventário' THEN '999' ELSE '949' END END END AS cfop,
       trim(coalesce(cfop, '')) = '' AS sugerido
FROM n
"""


def _rate(row: str, product: str, default: int) -> str:
    chosen = f"coalesce({row}, CASE WHEN coalesce({product}, 0) <> 0 THEN {product} END, {default})"
    return f"CAST(least(greatest({chosen}, 0), 100) AS DECIMAL(38,10))"


REFORM_TAX_CALCULATION_SQL = MOVEMENTS_CTE + f"""
, b AS (
  SELECT id, CAST(qty AS DECIMAL(38,10)) * coalesce(unit_price, 0) AS base, coalesce(ptipo = 'Serviço', false) AS servico,
         {_rate('cbs_rate', 'p_cbs', 9)} AS cbs, {_rate('ibs_rate', 'p_ibs', 18)} AS ibs, {_rate('iss_rate', 'p_iss', 5)} AS iss
  FROM joined
),
t AS (
  SELECT id, base,
         base * cbs * 0.01::DECIMAL(3,2) AS cbs_value,
         CASE WHEN servico THEN 0 ELSE base * ibs * 0.01::DECIMAL(3,2) END AS ibs_value,
         CASE WHEN servico THEN base * iss * 0.01::DECIMAL(3,2) ELSE 0 END AS iss_value
  FROM b
)
SELECT id, CAST(base AS DECIMAL(26,8)) AS base_value, CAST(cbs_value AS DECIMAL(26,8)) AS cbs_value,
       CAST(ibs_value AS DECIMAL(26,8)) AS ibs_value, CAST(iss_value AS DECIMAL(26,8)) AS iss_value,
       CAST(base + cbs_value + ibs_value + iss_value AS DECIMAL(26,8)) AS total_value
FROM t
"""

MOVEMENT_PRODUCT_LABELS_SQL = MOVEMENTS_CTE + r"""
SELECT id, CASE WHEN pid IS NULL THEN '(produto removido)' ELSE psku || ' - ' || trim(pdesc) END AS produto,
       coalesce(pforn, '') AS fornecedor
FROM joined
"""

MUNICIPALITY_IMPORT_SQL = f"""
WITH c AS (
  SELECT upper(trim(uf)) AS uf, trim(nome) AS nome, trim(ibge) AS ibge FROM municipios
)
SELECT uf, lower(nome) AS nome_chave, ibge, min(nome) AS nome FROM c
WHERE uf IN ({_STATES}) AND nome <> '' AND regexp_full_match(ibge, '[0-9]{{6,8}}')
GROUP BY 1, 2, 3
"""

MOVEMENT_CITY_CODES_SQL = MOVEMENTS_CTE + ", munis AS (" + MUNICIPALITY_IMPORT_SQL.replace("WITH c AS", "WITH c0 AS").replace(
    "FROM c\n", "FROM c0\n") + r"""),
keys AS (SELECT uf, nome_chave, min(ibge) AS ibge FROM munis GROUP BY 1, 2)
SELECT m.id, coalesce(k.ibge, m.dest_city_ibge) AS dest_city_ibge, k.ibge IS NOT NULL AS resolvido
FROM mov m LEFT JOIN keys k ON k.uf = upper(trim(m.dest_uf)) AND k.nome_chave = lower(trim(m.dest_city))
"""


def _digits(text: str) -> str:
    return f"regexp_replace(concat({text}), '[^0-9]', '', 'g')"


def _points(value: str, code: str, whole: int, start: int, part: int) -> str:
    return f"CASE WHEN {value} = '{code}' THEN {whole} WHEN {value} LIKE '{code}%' THEN {start} WHEN {value} LIKE '%{code}%' THEN {part} END"


CATALOG_CODE_SEARCH_SQL = f"""
WITH hits AS (
  SELECT 1 AS busca, id, {_points(_digits('id'), '12', 100, 60, 40)} AS score FROM produtos
  UNION ALL SELECT 2, id, {_points("lower(trim(coalesce(sku, '')))", 'eletrn-000001', 80, 55, 35)} FROM produtos
  UNION ALL SELECT 3, id, {_points(_digits('ean'), '7891', 90, 60, 40)} + {_points(_digits('cfop'), '5102', 100, 60, 40)} FROM produtos
  UNION ALL SELECT 4, id, CASE WHEN {_digits('id, sku, descricao, ncm, ean, marca, categoria')} LIKE '%000001%' THEN 25 END FROM produtos
  UNION ALL SELECT 5, id, {_points(_digits('ncm'), '84', 90, 60, 40)} FROM produtos
)
SELECT busca, row_number() OVER (PARTITION BY busca ORDER BY score DESC, id) AS posicao, id, score
FROM hits WHERE score IS NOT NULL
"""

REGISTRATION_VALIDATION_SQL = f"""
SELECT 'fornecedor' AS cadastro, id,
       CASE WHEN {_blank('nome')} THEN 'nome'
            WHEN NOT {_blank('documento')} AND NOT regexp_full_match(trim(documento), '[0-9]{{14}}') THEN 'cnpj' END AS erro
FROM pessoas WHERE upper(trim(tipo)) = 'F'
UNION ALL
SELECT 'produto', id,
       CASE WHEN {_blank('descricao')} THEN 'descricao'
            WHEN {_blank('categoria')} THEN 'categoria'
            WHEN coalesce(trim(tipo), '') NOT IN ('Bem', 'Serviço') THEN 'tipo'
            WHEN {_blank('ncm')} THEN CASE WHEN trim(tipo) = 'Bem' THEN 'ncm' END
            WHEN NOT regexp_full_match(trim(ncm), '[0-9]{{8}}') THEN 'ncm' END AS erro
FROM produtos
WHERE {_blank('descricao')} OR {_blank('categoria')} OR coalesce(trim(tipo), '') NOT IN ('Bem', 'Serviço')
   OR ({_blank('ncm')} AND trim(tipo) = 'Bem') OR (NOT {_blank('ncm')} AND NOT regexp_full_match(trim(ncm), '[0-9]{{8}}'))
UNION ALL
SELECT 'produto', id,
       CASE WHEN {_blank('nbs')} AND trim(tipo) = 'Serviço' THEN 'nbs'
            WHEN NOT {_blank('nbs')} AND NOT regexp_full_match(trim(nbs), '[0-9]{{9}}') THEN 'nbs'
            WHEN {_blank('ean')} THEN NULL
            WHEN NOT regexp_full_match(trim(ean), '[0-9]{{8}}|[0-9]{{12,14}}') THEN 'ean'
            WHEN length(trim(ean)) = 13 AND NOT {_gtin_ok('trim(ean)')} THEN 'ean' END
FROM produtos
WHERE NOT {_blank('descricao')} AND NOT {_blank('categoria')} AND trim(tipo) IN ('Bem', 'Serviço')
  AND CASE WHEN {_blank('ncm')} THEN trim(tipo) <> 'Bem' ELSE regexp_full_match(trim(ncm), '[0-9]{{8}}') END
"""

CATALOG_BATCH_SEARCH_SQL = rf"""
WITH lote AS (
  SELECT linha, nullif(lower(trim(sku)), '') AS sku, nullif(lower(trim(marca)), '') AS marca,
         list_filter(string_split_regex(lower(trim(coalesce(descricao, ''))), '\s+'), lambda w: w <> '') AS termos
  FROM produtos_lote
), buscas AS (
  SELECT linha, 'sku' AS busca, sku, NULL AS marca, CAST([] AS VARCHAR[]) AS termos FROM lote WHERE sku IS NOT NULL
  UNION ALL SELECT linha, 'texto', NULL, NULL, termos FROM lote WHERE len(termos) > 0
  UNION ALL SELECT linha, 'marca', NULL, marca, termos[1:1] FROM lote WHERE marca IS NOT NULL AND len(termos) > 0
), p AS (
  SELECT id, lower(trim(sku)) AS p_sku, lower(trim(marca)) AS p_marca, {_TERM_TEXT} AS texto,
         regexp_replace({_TERM_TEXT}, '[^0-9]', '', 'g') AS digitos
  FROM produtos
), pontos AS (
  SELECT linha, busca, id,
    CASE WHEN sku IS NULL THEN 0 WHEN p_sku = sku THEN 80 WHEN starts_with(p_sku, sku) THEN 55 WHEN contains(p_sku, sku) THEN 35 END
    + CASE WHEN marca IS NULL THEN 0 WHEN p_marca = marca THEN 60 WHEN starts_with(p_marca, marca) THEN 55 WHEN contains(p_marca, marca) THEN 35 END
    + coalesce(list_sum(list_transform(termos, lambda t: CASE
        WHEN length(regexp_replace(t, '[^0-9]', '', 'g')) >= 6
        THEN CASE WHEN contains(digitos, regexp_replace(t, '[^0-9]', '', 'g')) THEN 25 ELSE -100000 END
        WHEN contains(texto, t) THEN 12 ELSE -100000 END)), 0) AS score
  FROM buscas, p
)
SELECT linha, busca, id, row_number() OVER (PARTITION BY linha, busca ORDER BY score DESC, id) AS posicao, CAST(score AS INTEGER) AS score
FROM pontos WHERE score > 0
"""

RELATIONAL_LOAD_CHECK_SQL = """
WITH v AS (
  SELECT 'tbl_cliente' AS tabela, id, unnest([
    {'c': 'nome', 'v': nome, 'n': 45, 'o': true}, {'c': 'cpf', 'v': documento, 'n': 12, 'o': true}], recursive := true)
  FROM pessoas WHERE upper(trim(tipo)) = 'C'
  UNION ALL
  SELECT 'tbl_produto', id, unnest([
    {'c': 'nome', 'v': descricao, 'n': 45, 'o': true}, {'c': 'fabricante', 'v': marca, 'n': 45, 'o': true},
    {'c': 'codigo_ean', 'v': ean, 'n': 45, 'o': false}], recursive := true)
  FROM produtos
)
SELECT tabela, c AS coluna, id, CASE WHEN v IS NULL THEN 'nulo' ELSE 'longo' END AS problema
FROM v WHERE (v IS NULL AND o) OR length(v) > n
UNION ALL
SELECT tabela, 'id', id, 'faixa' FROM (
  SELECT 'tbl_cliente' AS tabela, id FROM pessoas WHERE upper(trim(tipo)) = 'C' UNION ALL SELECT 'tbl_produto', id FROM produtos
) WHERE id NOT BETWEEN -2147483648 AND 2147483647
"""

SUPPLIER_DELETE_UNLINK_SQL = """
WITH f AS (
  SELECT trim(nome) AS nome, count(*) FILTER (WHERE ativo IS DISTINCT FROM false) AS restantes, count(*) FILTER (WHERE ativo = false) AS saem
  FROM pessoas WHERE upper(trim(tipo)) = 'F' AND trim(nome) <> '' GROUP BY 1
)
SELECT id, CASE WHEN restantes > 0 THEN fornecedor END AS fornecedor, restantes
FROM produtos JOIN f ON trim(fornecedor) = nome WHERE saem > 0
"""
