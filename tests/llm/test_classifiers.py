"""Text classifiers on held-out rows; all texts are made up for the tests."""

import random

import numpy as np
import pytest

from notaflow.llm.language import codewords, decode, identify_languages, train_languages
from notaflow.llm.quality import fit_quality, score_quality
from notaflow.llm.quality_rules import apply_rules, text_statistics
from notaflow.llm.secret_scan import candidates, scan, train_filter
from notaflow.llm.toxicity import fit_severity, grade_toxicity

ENDINGS = {"aa": "ing ed tion ness", "bb": "ou eau eux ment", "cc": "ung keit lich sch"}
ODD = [(None, None), (-1, None), (-2, ""), (-3, " \n"), (-4, "12 34 !!"), (-5, "word " * 50_000), (-5, "word " * 50_000)]


def text(rng, endings, n=40):
    return " ".join("".join(rng.choices("aeiourst", k=3)) + rng.choice(endings.split()) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([*enumerate(texts), *ODD], "doc_id long, text string")


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, ENDINGS[lang]), lang) for i, lang in enumerate(list(ENDINGS) * 60)]
    learned = spark.createDataFrame([*rows, (999, None, "aa"), (1000, "x", None)], "doc_id long, text string, lang string")
    model = train_languages(learned)
    unseen = list(ENDINGS) * 20
    found = identify_languages(table(spark, [text(rng, ENDINGS[lang]) for lang in unseen]), model).collect()
    assert np.mean([found[i]["lang_pred"] == lang for i, lang in enumerate(unseen)]) >= 0.95
    odd = {r["doc_id"]: r for r in found[len(unseen) :]}
    assert {odd[i]["lang_pred"] for i in (None, -1, -2, -3, -4)} == {"und"}
    assert odd[-5]["lang_pred"] in ENDINGS
    nothing = identify_languages(learned.select("doc_id", "text"), train_languages(learned.limit(0))).select("lang_pred").distinct()
    assert [r[0] for r in nothing.collect()] == ["und"]


def test_a_wrong_bit_does_not_change_the_language(spark):
    model = train_languages(spark.createDataFrame([(i, f"{c} {c}", c) for i, c in enumerate("abcd" * 3)], "doc_id long, text string, lang string"))
    margins = model.codes[2] * 3.0
    margins[0] *= -0.2
    assert decode(model, margins)[0] == "c"
    assert all((a != b).sum() >= 3 for i, a in enumerate(codewords(12)) for b in codewords(12)[:i])


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    poor = [lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w + " " + w + " " + w for w in t.split()), lambda t: t.replace(" ", "### ")]
    make = lambda i: poor[i % 3](text(rng, ENDINGS["aa"])) if i % 2 else text(rng, ENDINGS["aa"])
    model = fit_quality([make(i) for i in range(300)], [1 - i % 2 for i in range(300)])
    scores = [r["score"] for r in score_quality(table(spark, [make(i) for i in range(60)]), model).collect()]
    assert np.mean([(s >= 0.5) == (i % 2 == 0) for i, s in enumerate(scores[:60])]) >= 0.95
    assert all(0 <= s <= 1 for s in scores) and scores[60] == scores[62]


def test_severity_of_unseen_texts(spark):
    rng = random.Random(3)
    insults = ["grumblefink", "snotwhistle", "dungpate"]
    make = lambda n: " ".join(rng.sample(t := text(rng, ENDINGS["bb"]).split() + rng.choices(insults, k=n), len(t)))
    numbers = [0, 0, 0, 0, 1, 3, 9]
    model = fit_severity([make(n) for n in numbers * 60], [int(n > 0) for n in numbers * 60])
    found = grade_toxicity(table(spark, [make(n) for n in numbers * 10]), model).collect()
    assert np.mean([found[i]["toxic"] == (n > 0) for i, n in enumerate(numbers * 10)]) >= 0.97
    severity = {n: np.mean([found[i]["severity"] for i, m in enumerate(numbers * 10) if m == n]) for n in (0, 1, 3, 9)}
    assert severity[0] < severity[1] < severity[3] < severity[9]
    assert not any(r["toxic"] for r in found[len(numbers) * 10 :])
    assert not grade_toxicity(table(spark, ["a b"]), fit_severity(["a b"], [0])).first()["toxic"]


def brute_force(value):
    words = (value or "").split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (value or "").split("\n") if line.strip()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in value or ""), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_agree_with_brute_force(spark):
    rng = random.Random(4)
    again = text(rng, "x", 10)
    texts = [f"{again} b {again}\n{again}", "a b\na b\n\n", "a " * 30, "# <b> é|ç", *(text(rng, "a b c", rng.randint(1, 60)) for _ in range(20))]
    found = text_statistics(table(spark, texts).where("doc_id is null or doc_id > -5")).collect()
    for row, value in zip(found, [*texts, *(t for _, t in ODD[:5])]):
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == brute_force(value)


def test_rules_mark_poor_documents_and_leave_good_ones(spark):
    rng = random.Random(5)
    make = lambda i: text(rng, "a b c", 50).replace(" ", " ## " if i % 4 == 0 else " ")
    docs = table(spark, [make(i) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in apply_rules(docs, labels).collect()}
    assert all(found[i]["kept"] == (i % 4 > 0) for i in range(400))
    assert found[0]["rule"] and not found[-2]["kept"] and found[-2]["base_failed"]
    unlabelled = apply_rules(docs, labels.limit(0))
    assert unlabelled.where("not base_failed and not kept").isEmpty()


def test_every_assigned_value_and_long_run_is_a_candidate():
    # All values are made up for the test.
    for text, expected in [
        ("password: hunter2", ["hunter2"]), ('"db_password": "a b!@#:c"', ["a b!@#:c"]), ("secret=Abc!def:ghi@jkl#mno;", ["Abc!def:ghi@jkl#mno"]),
        ("x?api_key=short&token=other1", ["short", "other1"]), ("secret=" + "0a" * 20, ["0a" * 20]), ("see AbCdEfGhIjKlMnOpQrSt.", ["AbCdEfGhIjKlMnOpQrSt."]),
        ("token = 'open", ["open"]), ("-" * 40, []), ("key: \n", []), (None, []), ("", []),
        ("db://admin:hunter22@host/x db://host:80/a@b", ["hunter22"]), ("Authorization: Bearer abc123", ["abc123"]), ("token=db://a:b1@h", ["db://a:b1@h"]),
        ("PWD=a1 " + "b2" * 10 + " key=c3", ["a1", "b2" * 10, "c3"]),
    ]:
        assert [text[a : a + n] for a, n in candidates(text)] == expected


def test_secrets_are_told_from_lookalikes(spark):
    """All keys and checksums here are random and made up for the test."""
    rng = random.Random(6)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = []
    for i in range(300):
        before, secret = [('token = "', True), ("commit ", False), ("sha1 sum ", False)][i % 3]
        rows.append((i, f"{text(rng, 'a b', 5)} {before}{key()} {text(rng, 'a b', 5)}", "src/a.py", secret))
    found = spark.createDataFrame(rows, "doc_id long, text string, path string, secret boolean").selectExpr(
        "*", "cast(length(regexp_extract(text, '^(.*)[0-9a-f]{40}', 1)) as long) as start", "40L as length"
    )
    model = train_filter(found.where("doc_id < 200"), trees=15)
    unseen = spark.createDataFrame(rows[200:] + [(-1, None, None, None), (-2, "", "x", None)], "doc_id long, text string, path string, secret boolean")
    judged = {r["doc_id"]: r["secret"] for r in scan(unseen, model).collect()}
    assert judged == {r[0]: r[3] for r in rows[200:]}
    unjudged = scan(unseen, train_filter(found.limit(0))).collect()
    assert {r["doc_id"] for r in unjudged} == set(judged) and {(r["probability"], r["secret"]) for r in unjudged} == {(None, None)}


@pytest.mark.parametrize("judge", [lambda d: score_quality(d, fit_quality([], [])), lambda d: grade_toxicity(d, fit_severity([], [])), text_statistics])
def test_empty_tables(spark, judge):
    assert judge(table(spark, []).limit(0)).count() == 0
