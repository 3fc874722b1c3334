"""Conversation repair against an exhaustive search and a row-by-row model; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from notaflow.llm.conversations import COMPLETE, INSERT, INSERT_COST, NEXT, TRUNCATED, USELESS, cheapest_edits, repair, repair_digests, steps_from

SCHEMA = "conv_id long, turn long, role string, text string, place int, code string"


def least_repair(codes):
    """Cost and edits from each place and last role to the end, place by place."""
    after = [(0, "") if last in COMPLETE else (1000, "") for last in range(4)]
    for place in range(len(codes), -1, -1):
        here = after if place == len(codes) else [
            min((cost + after[n][0], edit + after[n][1]) for edit, cost, (p, n) in steps_from(codes, place, last) if p > place)
            for last in range(4)
        ]
        for _ in range(3):
            here = [min(here[last], (INSERT_COST + here[NEXT[last]][0], INSERT + here[NEXT[last]][1])) for last in range(4)]
        after = here
    return after[0]


def test_cheapest_edits_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(3000):
        codes = bytes(rng.choice([0, 1, 2, 3, 2, 3]) + rng.choice([0, 0, 0, TRUNCATED, USELESS]) for _ in range(rng.randint(0, 12)))
        assert cheapest_edits(codes) == least_repair(codes)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 1, "user", "Hello."), (2, 4, "assistant", "cut of"), (2, 5, "assistant", " \n"), (2, 5, "user", "Hello."),
        (3, 0, "user", "One?"), (3, 0, "user", "One?"), (3, None, None, None), (3, 7, "tool", "42."),
        (4, 0, "assistant", "Only me."), (None, 0, "user", "Whose?"), (5, None, "", ""),
    ]
    rows += [(6, i, ("user", "assistant")[i % 2], f"{i} " + "long. " * 2000) for i in range(400) if i != 77]
    return spark.createDataFrame([(*r, 0, "c") for r in rows], SCHEMA)


def test_faults_edits_and_repaired_turns(turns):
    summary, repaired = repair(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in summary.collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 1, 7, "KKDD"),
        3: (6, 1, 1, 0, 3, 8, "DKDR"),
        4: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
        5: (0, 1, 0, 0, 0, 3, "D"),
        6: (1, 0, 0, 0, 1, 2, "K" * 77 + "I" + "K" * 322),
    }
    conversations = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        conversations[r["conv_id"]].append((r["role"], r["text"]))
    assert conversations[2] == [("user", "Hello."), ("assistant", "cut of")]
    assert conversations[3] == [("user", "One?"), ("assistant", "42.")]
    assert conversations[4] == [("user", ""), ("assistant", "Only me.")]
    assert conversations[None] == [("user", "Whose?"), ("assistant", "")]
    assert 5 not in conversations and len(conversations[6]) == 400


def test_digests_cover_conversations_without_turns(turns, spark):
    every = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r["conv_id"]: r for r in repair_digests(turns, every).collect()}
    assert set(found) == {None, 1, 2, 3, 4, 5, 6, 9}
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"user:One?\nassistant:42.").hexdigest()
    assert found[5]["repaired_sha256"] == found[9]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert tuple(found[9])[1:-1] == (0, 0, 0, 0, 0, 0, "")
    assert repair_digests(turns.limit(0), turns.limit(0)).count() == 0
