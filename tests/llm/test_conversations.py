"""Conversation repair against a plain table of cheapest edits; all turns are made up for the tests."""

import hashlib
import random
from itertools import pairwise

import pytest

from roofatlas.llm import conversations

FOLLOWS = {"": ("user", "assistant"), "s": ("user",), "u": ("assistant",), "a": ("user",)}


def plain_repair(rows):
    """Report and repaired turns of one conversation, by keeping the best edits for every last role."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = [r[0] for r in rows if r[0] is not None]
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    def offer(best, last, way):
        best[last] = min(best.get(last, way), way)

    def next_role(last):
        return "assistant" if last == "u" else "user"

    def with_inserted(best):
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                offer(best, next_role(last)[0], (cost + 5, audit + "I", out + ((next_role(last), ""),)))
        return best

    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, out) in with_inserted(best).items():
            offer(after, last, (cost + 2, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            if role[:1] == next_role(last)[0] or role[:1] == "s" and not last:
                offer(after, role[0], (cost, audit + "K", out + ((role, text),)))
            offer(after, next_role(last)[0], (cost + 1, audit + "R", out + ((next_role(last), text),)))
        best = after
    cost, audit, out = min(way for last, way in with_inserted(best).items() if last in ("", "a"))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest if out else None


def repaired(spark, rows):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id bigint, turn bigint, role string, text string, place string")
    report, after = conversations.repair(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digests(after).collect()}
    return {r[0]: (*r[1:], digests.get(r[0])) for r in report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}


def some_turns(rng, n):
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t\n", "One more.  ", "Well", *(f"Number {k}." for k in range(30))]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", "u"]
    return [(rng.choice([*range(n), None]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("stretch", [512, 3])
def test_repairs_equal_a_plain_table_of_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    talks = {k: some_turns(rng, rng.randint(1, 12)) for k in range(400)} | {900: some_turns(rng, 700)}
    found = repaired(spark, [(k, *turn) for k, turns in talks.items() for turn in turns])
    assert found == {k: plain_repair(turns) for k, turns in talks.items()}


def test_a_sound_conversation_stays_and_faults_go(spark):
    sound = [(0, "system", "Be brief."), (1, "user", "Hello?"), (2, "assistant", "Hi!")]
    found = repaired(spark, [(1, *t) for t in sound] + [(None, *t) for t in [*sound, sound[2], (5, "user", "So I")]])
    digest = hashlib.sha256(b"system:Be brief.\nuser:Hello?\nassistant:Hi!").hexdigest()
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK", digest), None: (2, 0, 1, 1, 1, 4, "KKKDD", digest)}


def test_nulls_long_texts_and_no_rows(spark):
    found = repaired(spark, [(1, None, None, None), (2, 0, None, "Long. " * 200_000), (2, 1, "assistant", "Yes.")])
    assert found[1] == (0, 1, 0, 0, 0, 2, "D", None) and found[2][:7] == (0, 0, 0, 0, 1, 1, "RK")
    report, after = conversations.repair(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert report.count() == after.count() == conversations.digests(after).count() == 0


def test_searches_stay_short_on_long_faulty_stretches():
    rng = random.Random(8)
    for letters in ("sua", "suaSUA-o", "U", "s", "uuA", "-"):
        turns = "".join(rng.choice(letters) for _ in range(512))
        assert conversations.crossings(turns)
