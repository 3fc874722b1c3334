"""Invoice issue/cancel replay against branch stock.

An action on an invoice moves the stock of every product on it, and the whole
action is rejected when any balance would go below zero, so the decisions of
one branch depend on each other in request order. Branches are independent:
an invoice belongs to one branch and stock is kept per branch. The replay
therefore hash-partitions actions by branch, sorts each partition by request
order and folds it in a ``mapInPandas`` task that streams Arrow batches. The
task keeps only what its actions have moved and the state of invoices that
still have actions ahead; each action row carries the invoice's lines (one
entry per product, quantities summed) and their opening balances, so nothing
is looked up or collected per group. Final stock and statuses are rebuilt in
Spark from the accepted outcomes.

Where a branch has too many actions for one task, most of them are decided
beforehand, in rounds over all tasks: whatever the undecided actions before it
turn out to be, a balance stays within bounds, and these often settle an
action. Only what is still open after the last round is folded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.functions.text import trim_all
from notaflow.operators.invoices import distinct_lines
from notaflow.session import materialize

QTY_SCALE = 10_000  # quantities have 4 decimals; the fold works on exact integers

#: Actions of one branch that a task folds; with more, rounds come first.
MOST_FOLDED = 2_000_000
ROUNDS = 4

REPLAY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("nf_id", T.LongType()),
    T.StructField("acao", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("status_after", T.StringType()),
    T.StructField("sinal", T.IntegerType()),
])


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold actions sorted by (branch, seq); state is carried across batches."""
    branch = object()
    moved: dict[int, int] = {}
    invoices: dict[int, tuple[str, bool]] = {}
    for pdf in batches:
        out_status, out_ok, out_sign = [], [], []
        for row in pdf.itertuples(index=False):
            if row.filial_id != branch:
                branch, moved, invoices = row.filial_id, {}, {}
            status, posted = invoices.get(row.nf_id, (row.status0, bool(row.posted0)))
            products = list(row.produtos) if row.produtos is not None else []
            qtys = list(row.qtds) if row.qtds is not None else []
            openings = list(row.aberturas) if row.aberturas is not None else []
            direction = 1 if row.tipo == "ENTRADA" else -1 if row.tipo == "SAIDA" else 0
            sign, ok = 0, False
            if row.acao == "issue" and status == "RASCUNHO" and products:
                sign = direction
            elif row.acao == "cancel" and status in ("RASCUNHO", "EMITIDA"):
                sign = -direction if posted else 0
            else:
                sign = None
            if sign is not None:
                after = {p: moved.get(p, 0) + sign * int(q) for p, q in zip(products, qtys)} if sign else {}
                if all(after[p] + int(o) >= 0 for p, o in zip(products, openings) if sign):
                    moved.update(after)
                    ok = True
                    if row.acao == "issue":
                        status, posted = "EMITIDA", True
                    else:
                        status, posted = "CANCELADA", False
            if row.ultima:
                invoices.pop(row.nf_id, None)
            else:
                invoices[row.nf_id] = (status, posted)
            out_status.append(status)
            out_ok.append(ok)
            out_sign.append(int(sign) if ok and sign else 0)
        yield pd.DataFrame({
            "seq": pdf["seq"], "nf_id": pdf["nf_id"], "acao": pdf["acao"],
            "accepted": out_ok, "status_after": out_status, "sinal": pd.array(out_sign, dtype="int32"),
        })


def invoice_lines_by_product(items: DataFrame) -> DataFrame:
    """Per invoice and product, the summed quantity (scaled to integers) of lines with a product.

    Exact repeats count once. The columns that aren't summed only tell repeats
    from other lines, so a hash of the line stands for them in the shuffle.
    """
    # Hashing skips NULL, so where the NULLs are is hashed as well.
    whole = F.xxhash64(*items.columns, *[F.col(c).isNull() for c in items.columns])
    lines = distinct_lines(items.filter(F.col("produto_id").isNotNull()).select("nf_id", "item", "produto_id", "qtd", whole.alias("linha")))
    return lines.groupBy("nf_id", "produto_id").agg(
        (F.sum("qtd") * QTY_SCALE).cast("bigint").alias("q")
    )


def opening_stock(opening: DataFrame) -> DataFrame:
    """One row per (branch, product) (rows equal in the key are copies)."""
    return opening.distinct()


def replay_invoice_actions(
    actions: DataFrame, headers: DataFrame, items: DataFrame, opening: DataFrame, summed: DataFrame | None = None
) -> DataFrame:
    """Outcome of every action, applied in ``seq`` order per branch.

    ``headers`` are current headers; ``summed`` is what ``invoice_lines_by_product``
    makes of ``items``, if it is there already. Returns seq, nf_id, acao (trimmed,
    lower-cased), accepted, status_after and ``sinal``, the direction in
    which an accepted action moved the invoice's stock (+1, -1 or 0).
    """
    acts = actions.select("seq", "nf_id", F.lower(trim_all("acao")).alias("acao"))
    last = F.max("seq").over(Window.partitionBy("nf_id"))
    acts = acts.withColumn("ultima", F.col("seq") == last)
    h = headers.select(
        F.col("id").alias("nf_id"), "filial_id", F.col("status").alias("status0"),
        F.coalesce(F.col("estoque_postado"), F.lit(False)).alias("posted0"), F.col("tipo_operacao").alias("tipo"),
    )
    summed = invoice_lines_by_product(items) if summed is None else summed
    per_product = summed.join(h.select("nf_id", "filial_id"), "nf_id")
    open_q = opening_stock(opening).select("filial_id", "produto_id", (F.col("qtd") * QTY_SCALE).cast("bigint").alias("o"))
    per_product = per_product.join(open_q, ["filial_id", "produto_id"], "left")
    per_product = per_product.withColumn("o", F.coalesce("o", F.lit(0)))
    known, decided = acts.join(h, "nf_id"), None
    if actions.count() > MOST_FOLDED and (known.groupBy("filial_id").count().agg(F.max("count")).first()[0] or 0) > MOST_FOLDED:
        known, per_action, decided = _decide_in_rounds(known, per_product)
        known = known.join(_packed(per_action, "seq"), "seq", "left")
    else:
        known = known.join(_packed(per_product, "nf_id"), "nf_id", "left")
    # An explicit partition count keeps adaptive execution from merging
    # branches into one task: each branch's fold is sequential, branches are not.
    cores = actions.sparkSession.sparkContext.defaultParallelism
    folded = (
        known.repartition(cores, "filial_id")
        .sortWithinPartitions("filial_id", "seq")
        .select("filial_id", "seq", "nf_id", "acao", "ultima", "status0", "posted0", "tipo", "produtos", "qtds", "aberturas")
        .mapInPandas(_replay, REPLAY_SCHEMA)
    )
    unknown = acts.join(h.select("nf_id"), "nf_id", "left_anti").select(
        "seq", "nf_id", "acao", F.lit(False).alias("accepted"), F.lit(None).cast("string").alias("status_after"),
        F.lit(0).alias("sinal"),
    )
    return folded.unionByName(unknown) if decided is None else folded.unionByName(unknown).unionByName(decided)


def _packed(lines: DataFrame, key: str) -> DataFrame:
    """Products, quantities and balances of each ``key`` as arrays; an invoice has few products, so they stay small."""
    packed = lines.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("produto_id", "q", "o"))).alias("l"))
    return packed.select(key, F.col("l.produto_id").alias("produtos"), F.col("l.q").alias("qtds"), F.col("l.o").alias("aberturas"))


def _decide_in_rounds(known: DataFrame, per_product: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide what can be decided without folding: (open actions, their products, outcomes of the others).

    An open action either moves the stock in the direction of its invoice or
    does nothing. So the balances before a later action lie between two running
    sums. If the lower one covers the action, it is accepted; if the higher one
    doesn't, it is rejected. Each round decides at most the first open action
    of an invoice. Open actions come back with the balances that the decided
    ones leave them, and with their invoice's status so far.
    """
    issue, cancel = F.col("acao") == "issue", F.col("acao") == "cancel"
    way = F.when(F.col("tipo") == "ENTRADA", 1).when(F.col("tipo") == "SAIDA", -1).otherwise(0)
    state = known.join(per_product.select("nf_id").distinct().withColumn("linhas", F.lit(True)), "nf_id", "left").withColumns({
        "linhas": F.coalesce("linhas", F.lit(False)), "sentido": F.when(issue, way).when(cancel, -way).otherwise(0),
        "aberta": F.lit(True), "accepted": F.lit(False), "status_after": F.lit(None).cast("string"), "sinal": F.lit(0),
    })
    state = materialize(state, "acoes-abertas")
    earlier = Window.partitionBy("filial_id", "produto_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    invoice = Window.partitionBy("nf_id")

    def before(moved) -> F.Column:
        return F.col("o") + F.coalesce(F.sum(moved).over(earlier), F.lit(0))

    def lines() -> DataFrame:
        return per_product.join(state.select("nf_id", "seq", "sentido", "aberta", "sinal"), "nf_id")

    for _ in range(ROUNDS):
        # Quantities can be negative.
        own, moved = F.col("sentido") * F.col("q"), F.col("sinal") * F.col("q")
        least, most = (F.when(F.col("aberta"), bound(own, F.lit(0))).otherwise(moved) for bound in (F.least, F.greatest))
        bounds = lines().select("seq", "aberta", (before(least) + own).alias("low"), (before(most) + own).alias("high"))
        bounds = bounds.where("aberta").groupBy("seq").agg(F.min("low").alias("low"), F.min("high").alias("high"))
        allowed = (issue & (F.col("status0") == "RASCUNHO") & F.col("linhas")) | (cancel & F.col("status0").isin("RASCUNHO", "EMITIDA"))
        moves = (F.col("sentido") != 0) & (issue | F.col("posted0"))
        verdict = (
            F.when(~F.coalesce(allowed, F.lit(False)), False).when(~moves | F.col("low").isNull() | (F.col("low") >= 0), True)
            .when(F.col("high") < 0, False)
        )
        first = F.col("aberta") & (F.min(F.when(F.col("aberta"), F.col("seq"))).over(invoice) == F.col("seq"))
        judged = state.join(bounds, "seq", "left").withColumn("agora", F.when(first, verdict))
        status = F.when(~F.col("agora"), F.col("status0")).when(issue, "EMITIDA").otherwise("CANCELADA")
        posted = F.when(~F.col("agora"), F.col("posted0")).otherwise(issue)
        judged = judged.withColumn("novo", F.when(F.col("agora").isNotNull(), F.struct(status.alias("s"), posted.alias("p"))))
        judged = judged.withColumn("da_nota", F.max("novo").over(invoice))
        state = materialize(judged.select(
            "seq", "nf_id", "acao", "ultima", "filial_id", "tipo", "linhas", "sentido",
            F.when(F.col("da_nota").isNotNull(), F.col("da_nota.s")).otherwise(F.col("status0")).alias("status0"),
            F.coalesce("da_nota.p", "posted0").alias("posted0"),
            (F.col("aberta") & F.col("agora").isNull()).alias("aberta"),
            F.coalesce("agora", "accepted").alias("accepted"),
            F.coalesce("novo.s", "status_after").alias("status_after"),
            F.when(F.col("agora") & moves, F.col("sentido")).otherwise(F.col("sinal")).alias("sinal"),
        ), "acoes-abertas")

    settled = before(F.when(F.col("aberta"), 0).otherwise(F.col("sinal") * F.col("q")))
    left = lines().select("seq", "aberta", "produto_id", "q", settled.alias("o")).where("aberta").drop("aberta")
    decided = state.where("not aberta").select(*[f.name for f in REPLAY_SCHEMA])
    return state.where("aberta").select(*known.columns), left, decided


def final_branch_stock(
    outcomes: DataFrame, headers: DataFrame, items: DataFrame, opening: DataFrame, summed: DataFrame | None = None
) -> DataFrame:
    """Stock per branch and product after the replay: opening plus accepted movements.

    ``summed`` is as in ``replay_invoice_actions``.
    """
    summed = invoice_lines_by_product(items) if summed is None else summed
    moved = outcomes.filter(F.col("accepted") & (F.col("sinal") != 0)).select("nf_id", "sinal")
    h = headers.select(F.col("id").alias("nf_id"), "filial_id")
    deltas = moved.join(h, "nf_id").join(summed, "nf_id").groupBy("filial_id", "produto_id").agg(
        F.sum(F.col("q") * F.col("sinal")).alias("__d")
    )
    open_q = opening_stock(opening).select("filial_id", "produto_id", F.col("qtd").cast("decimal(18,4)").alias("__o"))
    joined = open_q.join(deltas, ["filial_id", "produto_id"], "full")
    qtd = F.coalesce(F.col("__o"), F.lit(0).cast("decimal(18,4)")) + (
        F.coalesce(F.col("__d"), F.lit(0)).cast("decimal(38,0)") / F.lit(QTY_SCALE)
    )
    return joined.select("filial_id", "produto_id", qtd.cast("decimal(18,4)").alias("qtd"))


def final_invoice_status(outcomes: DataFrame, headers: DataFrame) -> DataFrame:
    """Status of every current invoice after the replay (unchanged when it had no action)."""
    last = outcomes.filter(F.col("status_after").isNotNull()).groupBy("nf_id").agg(
        F.max_by("status_after", "seq").alias("__s")
    )
    return headers.select("id", "status").join(last, headers["id"] == last["nf_id"], "left").select(
        "id", F.coalesce(F.col("__s"), F.col("status")).alias("status")
    )


def label_branch_stock(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Branch and product labels: 'Filial {id}'; SKU and description, or 'PID{id}' when unknown."""
    p = products.select(
        F.col("id").alias("produto_id"), F.col("sku").alias("__sku"), F.col("descricao").alias("__desc"), F.lit(True).alias("__hit")
    )
    joined = stock.join(p, "produto_id", "left")
    known = F.coalesce(F.col("__hit"), F.lit(False))
    return joined.select(
        "filial_id",
        F.concat(F.lit("Filial "), F.col("filial_id").cast("string")).alias("filial"),
        "produto_id",
        F.when(known, F.col("__sku")).otherwise(F.concat(F.lit("PID"), F.col("produto_id").cast("string"))).alias("sku"),
        F.when(known, F.col("__desc")).alias("descricao"),
        "qtd",
    )
