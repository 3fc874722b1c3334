"""Repair of conversations whose turns were lost, emptied, repeated, cut short or given to the wrong speaker.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word. The cheapest edits that lead there
are a shortest path through a lattice: so many turns read, and the role that
came last. It is searched from both ends at once.

Texts stay out of the search. It sees one byte for each turn, which is all
that a task holds of a conversation; the repaired turns are joined afterwards,
dealt by their place, so a very long conversation is spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notaflow.session import materialize

#: What a conversation's last role can be: none yet, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: The role that an inserted or changed turn gets after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
COMPLETE = (NOTHING, ASSISTANT)
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: A turn's code is its role, with these added.
TRUNCATED, USELESS = 4, 8


def edits_of(code: int | None) -> list[tuple[str, int, int, int]]:
    """All edits of a turn, or with None all insertions: edit, cost, last role before and after it."""
    if code is None:
        return [(INSERT, INSERT_COST, last, NEXT[last]) for last in range(4)]
    edits = [(DELETE, DELETE_COST, last, last) for last in range(4)]
    if not code & USELESS:
        cost, role = TRUNCATED_COST if code & TRUNCATED else 0, code % 4
        edits += [(REROLE, REROLE_COST + cost, last, NEXT[last]) for last in range(4)]
        edits += [(KEEP, cost, last, role) for last in range(4) if role == NEXT[last] or (last, role) == (NOTHING, SYSTEM)]
    return edits


CODES = (None, *range(16))
LEAVING = {(code, last): [(e, cost, after) for e, cost, before, after in edits_of(code) if before == last] for code in CODES for last in range(4)}
ENTERING = {(code, last): [(cost, before) for _, cost, before, after in edits_of(code) if after == last] for code in CODES for last in range(4)}


def steps_from(codes: bytes, place: int, last: int) -> list[tuple[str, int, tuple[int, int]]]:
    """The edits possible after ``place`` turns: edit, cost, and the node (place and last role) that it leads to."""
    steps = [(edit, cost, (place, after)) for edit, cost, after in LEAVING[None, last]]
    if place < len(codes):
        steps += [(edit, cost, (place + 1, after)) for edit, cost, after in LEAVING[codes[place], last]]
    return steps


def steps_to(codes: bytes, place: int, last: int) -> list[tuple[int, tuple[int, int]]]:
    """The edits that lead to a node: cost, and the node before."""
    steps = [(cost, (place, before)) for cost, before in ENTERING[None, last]]
    if place:
        steps += [(cost, (place - 1, before)) for cost, before in ENTERING[codes[place - 1], last]]
    return steps


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost of a repair and its edits; of equally cheap ones the first in the alphabet.

    Both searches go on until no path through what is left can be as cheap as
    the best crossing, so all cheapest paths are known: from the start up to
    some edit, and from there to the end.
    """
    ends = [(len(codes), last) for last in COMPLETE]
    ahead, back = {(0, NOTHING): 0}, dict.fromkeys(ends, 0)
    heap, reverse_heap = [(0, (0, NOTHING))], [(0, end) for end in ends]
    settled, settled_back = set(), set()
    best = back.get((0, NOTHING), float("inf"))
    while heap and reverse_heap and heap[0][0] + reverse_heap[0][0] <= best:
        if heap[0][0] <= reverse_heap[0][0]:
            (cost, node), mine, other, queue, done = heappop(heap), ahead, back, heap, settled
            steps = [] if node in done else [step[1:] for step in steps_from(codes, *node)]
        else:
            (cost, node), mine, other, queue, done = heappop(reverse_heap), back, ahead, reverse_heap, settled_back
            steps = [] if node in done else steps_to(codes, *node)
        done.add(node)
        for length, following in steps:
            total = cost + length
            if total < mine.get(following, float("inf")):
                mine[following] = total
                heappush(queue, (total, following))
                best = min(best, total + other.get(following, float("inf")))
    settled_back.update(ends)

    # Nodes of the forward search that lie on a cheapest path: those before a crossing, and what leads to them.
    on_path = {
        node for node in settled for _, cost, after in steps_from(codes, *node)
        if after in settled_back and ahead[node] + cost + back[after] == best
    }
    waiting = list(on_path)
    while waiting:
        node = waiting.pop()
        for cost, before in steps_to(codes, *node):
            if before in settled and before not in on_path and ahead[before] + cost == ahead[node]:
                on_path.add(before)
                waiting.append(before)

    # All cheapest paths are followed at once, as long as they share their edits.
    edits, spent, nodes = [], 0, {(0, NOTHING)}
    while spent < best or nodes.isdisjoint(ends):
        following = [
            (edit, cost, after)
            for node in nodes
            for edit, cost, after in steps_from(codes, *node)
            if after in settled_back and spent + cost + back[after] == best or after in on_path and spent + cost == ahead[after]
        ]
        edit, cost, _ = min(following)
        edits.append(edit)
        spent += cost
        nodes = {after for e, _, after in following if e == edit}
    return best, "".join(edits)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults, and repair it with the cheapest edits.

    ``turns`` has ``conv_id``, ``turn`` (whole number), ``role`` and ``text``;
    other columns are ignored. Turns are taken by number (null first), then
    role and text. A turn is blank, or repeats an earlier one, or is truncated
    (its last character ends no sentence). Blank and repeated turns go.

    Returns two tables. The first has a row for each conversation: ``gaps``
    (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles can't
    follow each other), ``cost`` and ``audit`` (D delete, I insert, K keep, R
    change the role). The second has the repaired turns: ``conv_id``,
    ``place``, ``role`` and ``text`` (empty where one was inserted). A null
    text is blank, a null role fits nowhere, and a null ``conv_id`` is a
    conversation like any other.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("row", F.row_number().over(in_order))
    rows = materialize(rows, "turns")

    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    marked = rows.select(
        "conv_id", "row", "turn", F.substring("role", 1, 1).alias("initial"), blank.alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
        F.sha2(F.to_json(F.struct("role", "text")), 256).alias("content"),
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("row")) > 1
    faults = marked.withColumn("duplicate", ~F.col("blank") & seen).drop("content")
    faults = faults.withColumn("truncated", F.col("truncated") & ~F.col("blank") & ~F.col("duplicate"))
    roles = F.create_map(*[F.lit(x) for last, name in ROLES.items() for x in (name[0], last)])
    code = F.coalesce(F.try_element_at(roles, "initial"), F.lit(NOTHING))
    code = code + F.when(F.col("truncated"), TRUNCATED).otherwise(0) + F.when(F.col("blank") | F.col("duplicate"), USELESS).otherwise(0)
    faults = materialize(faults.withColumn("code", code.cast("int")), "faults")

    pair = F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("row")), "initial")
    counted = faults.withColumn("illegal", ~pair.isin("su", "ua", "au")).groupBy("conv_id").agg(
        *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
        F.min("turn").alias("first"), F.max("turn").alias("last"),
    )
    numbers = faults.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.count("turn").alias("numbers"))
    gaps = F.coalesce(F.col("last") - F.col("first") + 1 - F.col("numbers"), F.lit(0)).cast("long")

    kind = turns.schema["conv_id"].dataType.simpleString()
    # A set number of partitions, as adaptive execution would put these small rows into one task.
    cores = turns.sparkSession.sparkContext.defaultParallelism
    ordered = faults.select("conv_id", "row", "code").repartition(4 * cores, "conv_id").sortWithinPartitions("conv_id", "row")
    # The first row of each conversation holds its cost and audit, the others its edits.
    edits = materialize(ordered.mapInPandas(_edits, f"conv_id {kind}, place long, row int, role string, cost long, audit string"), "edits")
    found = edits.where("place = 0").select(F.col("conv_id").alias("id"), "cost", "audit")
    summary = (
        counted.join(numbers.withColumnRenamed("conv_id", "other"), F.col("conv_id").eqNullSafe(F.col("other")))
        .join(found, F.col("conv_id").eqNullSafe(F.col("id")))
        .select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    )
    kept = rows.select(F.col("conv_id").alias("id"), F.col("row").alias("own"), F.col("role").alias("old"), "text")
    repaired = edits.where("place > 0").join(kept, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("own")), "left")
    return summary, repaired.select("conv_id", "place", F.coalesce("role", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _conversations(batches: Iterator[pd.DataFrame], column: str) -> Iterator[tuple[object, list | None]]:
    """The values of a column, conversation by conversation, in parts as they come; None after the last part of each."""
    current = None
    for batch in batches:
        ids, values = [None if pd.isna(i) else i for i in batch["conv_id"]], batch[column].tolist()
        starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            if current is not None and current != (ids[start],):
                yield current[0], None
            current = (ids[start],)
            yield ids[start], values[start:end]
    if current is not None:
        yield current[0], None


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes, ready = bytearray(), []
    for conv_id, part in _conversations(batches, "code"):
        if part is not None:
            codes += bytes(part)
            continue
        cost, audit = cheapest_edits(bytes(codes))
        ready.append((conv_id, 0, None, None, cost, audit))
        row, last, place = 0, NOTHING, 0
        for edit in audit:
            row += edit != INSERT
            if edit != DELETE:
                last = codes[row - 1] % 4 if edit == KEEP else NEXT[last]
                place += 1
                ready.append((conv_id, place, None if edit == INSERT else row, None if edit == KEEP else ROLES[last], None, None))
        codes = bytearray()
        if len(ready) >= 10_000:
            yield _edit_rows(ready)
            ready = []
    yield _edit_rows(ready)


def _edit_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "place", "row", "role", "cost", "audit"], dtype=object)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``repair``'s table of conversations, with the SHA-256 of each repaired one (``role:text``, a line for each turn).

    Has a row for every ``conv_id`` of ``conversations``; those without turns
    get zeros, an empty audit and the digest of an empty text.
    """
    summary, repaired = repair(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest, first, ready = hashlib.sha256(), True, []
        for conv_id, part in _conversations(batches, "line"):
            if part is None:
                ready.append((conv_id, digest.hexdigest()))
                digest, first = hashlib.sha256(), True
                if len(ready) == 10_000:
                    yield pd.DataFrame(ready, columns=["id", "digest"], dtype=object)
                    ready = []
                continue
            for line in part:
                digest.update(("" if first else "\n").encode() + line.encode("utf-8", "surrogatepass"))
                first = False
        yield pd.DataFrame(ready, columns=["id", "digest"], dtype=object)

    lines = repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    hashed = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(digests, f"id {kind}, digest string")
    every = conversations.select(F.col("conv_id").alias("every")).distinct()
    joined = every.join(summary, F.col("every").eqNullSafe(F.col("conv_id")), "left").join(hashed, F.col("every").eqNullSafe(F.col("id")), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256))
    return joined.select(F.col("every").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))
