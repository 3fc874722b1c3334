"""Readable quality rules, learned from labelled documents and applied as Spark conditions.

Every document gets a few statistics. Rules that mark poor documents are
learned by sequential covering: a rule grows by the threshold that gains most,
is pruned on rows it has not seen, and the rows it covers are set aside before
the next one is learned. The result is an ordered list of conditions such as
``symbol_share >= 12.5 and n_words < 300``. Counting is done by Spark over all
labelled rows; only counts per statistic and interval reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 8
#: Statistics that rules may use.
STATISTICS = (
    "n_words", "word_length", "symbol_share", "upper_share", "again_share", "distinct_share", "dup_line_share", "repeat_share",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words_in_repeated_windows(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words which the text has at least twice."""

    def counted(hashes: Column) -> Column:
        def covered(windows: Column) -> Column:
            ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
            positions = _let(ordered, lambda z: F.sort_array(F.transform(F.filter(z, lambda x, i: _has_twin(z, x, i)), lambda x: x.i)))
            gaps = _let(positions, lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
            return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
                F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
            )

        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return F.when(F.size(hashes) < WINDOW, 0).otherwise(_let(windows, covered))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), counted)


def _has_twin(ordered: Column, one: Column, at: Column) -> Column:
    """Whether a neighbour in hash order is the same window."""
    before = F.when(at > 0, F.get(ordered, at - 1).h == one.h)
    return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(ordered, at + 1).h == one.h, F.lit(False))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts over the whole text, and the shares (in %) that rules are made of.

    A null, empty or blank text has no words and zero everywhere. Repeated rows
    come back repeated; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    by_word = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _words_in_repeated_windows(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).alias("n_distinct"),
            F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1)))).alias("n_again"),
        ),
    )
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    counted = docs.select(
        "doc_id",
        by_word.alias("w"),
        by_line.alias("l"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("n_upper"),
    ).select("doc_id", "w.*", "l.*", "n_symbols", "n_upper")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part) * 100.0, F.col(whole)), F.lit(0.0))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (share("word_chars", "n_words") / 100).alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_again", "n_words").alias("again_share"),
        share("n_distinct", "n_words").alias("distinct_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
    )


@dataclass(frozen=True)
class Condition:
    """A statistic on one side of a threshold."""

    statistic: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _all_of(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def verdict(rules: list[Rule]) -> Column:
    """The first rule that holds, as text; null when none does and the document may stay."""
    column = F.lit(None).cast("string")
    for rule in reversed(rules):
        column = F.when(_all_of(rule), " and ".join(map(str, rule))).otherwise(column)
    return column


def learn_rules(
    labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, least_precision: float = 0.9, cuts: int = 20
) -> list[Rule]:
    """Learn ordered rules for the rows of ``labelled`` where ``poor`` is true.

    ``labelled`` has ``doc_id``, ``poor`` and the ``STATISTICS``. Two thirds of
    the rows grow the rules and the rest prunes them. A rule is taken while, on
    the pruning rows, at least ``least_precision`` of what it marks is poor.
    Without poor rows, or without good ones, there is no rule.
    """
    rows = materialize(labelled.select("poor", *STATISTICS, (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) > 0).alias("grows")))
    marks = [i / cuts for i in range(cuts + 1)]
    by_label = [rows.where(F.col("poor") == side).approxQuantile(list(STATISTICS), marks, 0.001) for side in (True, False)]
    if not all(map(any, by_label)):
        return []
    thresholds = {name: sorted({*a, *b}) for name, a, b in zip(STATISTICS, *by_label)}
    rules: list[Rule] = []
    left = rows
    while len(rules) < most_rules:
        rule = _pruned(_grown(left.where("grows"), thresholds, most_conditions), left.where("not grows"), least_precision)
        if not rule:
            break
        rules.append(rule)
        left = left.where(~_all_of(rule))
    return rules


def _cuts_up_to(value: Column, cuts: list[float]) -> Column:
    """How many of the sorted thresholds a value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))


def _grown(rows: DataFrame, thresholds: dict[str, list[float]], most_conditions: int) -> Rule:
    """Add the threshold that gains most information about the poor rows, again and again."""
    places = [F.struct(F.lit(name).alias("statistic"), _cuts_up_to(F.col(name), cuts).alias("above")) for name, cuts in thresholds.items()]
    placed = rows.withColumn("p", F.explode(F.array(*places)))
    rule: Rule = ()
    while len(rule) < most_conditions:
        counts: dict[str, dict[int, list[int]]] = defaultdict(lambda: defaultdict(lambda: [0, 0]))
        for r in placed.where(_all_of(rule)).groupBy("p.statistic", "p.above", "poor").count().collect():
            counts[r["statistic"]][r["above"]][r["poor"]] += r["count"]
        if not counts:
            break
        good, poor = (sum(c[side] for c in next(iter(counts.values())).values()) for side in (0, 1))
        if not poor or not good:
            break
        options = []
        for name, cuts in thresholds.items():
            for k, threshold in enumerate(cuts):
                over = [sum(c[side] for above, c in counts[name].items() if above > k) for side in (0, 1)]
                for at_least, (n, p) in ((True, over), (False, (good - over[0], poor - over[1]))):
                    if p:
                        gain = p * (log2(p / (p + n)) - log2(poor / (poor + good)))
                        options.append((gain, Condition(name, at_least, threshold)))
        gain, best = max(options, key=lambda x: (x[0], str(x[1])))
        if gain <= 0:
            break
        rule += (best,)
    return rule


def _pruned(rule: Rule, rows: DataFrame, least_precision: float) -> Rule:
    """The beginning of ``rule`` that does best on ``rows``; empty when it marks too many good ones."""
    if not rule:
        return ()
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    sums = [F.count_if(_all_of(s) & (F.col("poor") == side)) for s in starts for side in (False, True)]
    counts = rows.agg(*[c.alias(str(i)) for i, c in enumerate(sums)]).first()
    worth = [(counts[2 * i + 1] / max(counts[2 * i] + counts[2 * i + 1], 1), counts[2 * i + 1], s) for i, s in enumerate(starts)]
    precise = [(found, s) for precision, found, s in worth if found and precision >= least_precision]
    return max(precise, key=lambda x: (x[0], -len(x[1])))[1] if precise else ()


def apply_rules(docs: DataFrame, labels: DataFrame, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Statistics of every document, whether it fails the base limits, and whether it is kept.

    ``labels`` has ``doc_id`` and ``quality`` (0 poor, 1 good; null rows are
    skipped). A document fails the base limits with fewer than ``least_words``
    words or more than ``most_repeated`` % of them in repeated windows. Others
    are kept unless a learned rule, named in ``rule``, marks them as poor.
    """
    statistics = materialize(text_statistics(docs), "statistics")
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("poor"))
    rules = learn_rules(statistics.where(~base_failed).join(known, "doc_id"))
    judged = statistics.withColumns({"base_failed": base_failed, "rule": F.when(~base_failed, verdict(rules))})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with rules learned from all quality labels."""
    judged = apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
