"""Finds faults in conversations and repairs them with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. A turn may be kept, deleted or given the role of
the user or the assistant, and empty turns of these two may be inserted. Blank and
repeated turns must be deleted; keeping a truncated one has its price.

The edits are found by a depth-first branch-and-bound search on an explicit stack.
A prefix of edits is given up if its cost and the least cost of what follows
exceed the best solution so far, if it costs the same but reads later in the
alphabet, or if a better prefix has reached the same turn in the same state. An
empty stack proves the solution optimal. The least costs of what follows are worked
out from the last turn backwards, so that the search never strays far.

A conversation may hold any share of all turns. So all turns are put in order over
all tasks and cut into stretches of limited length. Each stretch is searched for
every state in which it can begin and end, and a conversation joins the results of
its stretches, which take about as much room as its edits.

Turns are ordered by number (nulls first), role and text. Defined results: null
roles and texts count as empty; repeated rows are repeated turns; a role counts by
its first letter; turns without a conversation's id form one conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofatlas.session import scratch_path

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Most turns that one search covers.
STRETCH = 512
#: States between two turns: at the start, after the system, a user, an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: In each state, the next state and the role of the turn that leads there.
NEXT = {START: (USER, "u"), SYSTEM: (USER, "u"), USER: (ASSISTANT, "a"), ASSISTANT: (USER, "u")}
#: States that a stretch can end in, by the state that it begins in.
WITHIN_REACH = {START: (START, SYSTEM, USER, ASSISTANT), SYSTEM: (SYSTEM, USER, ASSISTANT), USER: (USER, ASSISTANT), ASSISTANT: (USER, ASSISTANT)}
SOUND_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}


def moves(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Initial, cost and next state of every edit that a turn allows in a state."""
    following, role = NEXT[state]
    found = [("D", DELETE, state)]
    if turn != "-":
        kept = TRUNCATED * turn.isupper()
        if turn.lower() == role:
            found.append(("K", kept, following))
        elif turn.lower() == "s" and state == START:
            found.append(("K", kept, SYSTEM))
        found.append(("R", kept + REROLE, following))
    return found


def least_costs(turns: str, end: int) -> list[list[float]]:
    """For each position and state, the least cost from there to the end of ``turns`` in the state ``end``."""

    def with_inserted(costs: list[float]) -> list[float]:
        for _ in range(2):
            costs = [min(costs[s], INSERT + costs[NEXT[s][0]]) for s in range(4)]
        return costs

    bounds = [with_inserted([0 if s == end else math.inf for s in range(4)])]
    for turn in reversed(turns):
        after = bounds[-1]
        bounds.append(with_inserted([min(cost + after[to] for _, cost, to in moves(turn, s)) for s in range(4)]))
    return bounds[::-1]


def search(turns: str, begin: int, end: int) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from one state to another.

    ``turns`` has a letter for each turn: its role's initial (``o`` for other
    roles), a capital if it is truncated, ``-`` if it must be deleted.
    """
    bounds, n = least_costs(turns, end), len(turns)
    best: tuple[float, str] = math.inf, ""
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, begin, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        least = cost + bounds[at][state]
        if least > best[0] or least == best[0] and edits >= best[1][: len(edits)]:
            continue
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == n and state == end:
            best = cost, edits  # every worse one was given up above
            continue
        branches = [(at, NEXT[state][0], cost + INSERT, edits + "I")]
        if at < n:
            branches += [(at + 1, to, cost + price, edits + edit) for edit, price, to in moves(turns[at], state)]
        # the most promising branch goes on top of the stack
        branches.sort(key=lambda b: (b[2] + bounds[b[0]][b[1]], b[3]), reverse=True)
        stack += branches
    return None if best[0] == math.inf else best


def crossings(turns: str) -> list[dict]:
    """The cheapest edits of a stretch for every state that it can begin and end in."""
    found = []
    for begin, ends in WITHIN_REACH.items():
        for end in ends:
            if way := search(turns, begin, end):
                found.append({"begin": begin, "end": end, "cost": way[0], "edits": way[1]})
    return found


def joined(stretches: list[dict]) -> tuple[int, list[str]]:
    """Cost and edits, stretch by stretch, of the cheapest way through a whole conversation."""
    ways = {START: (0, "", ())}
    for stretch in stretches:
        further: dict[int, tuple[int, str, tuple]] = {}
        for c in stretch["crossings"]:
            if c["begin"] in ways:
                cost, edits, marks = ways[c["begin"]]
                way = cost + c["cost"], edits + c["edits"], (marks, len(c["edits"]))
                further[c["end"]] = min(further.get(c["end"], way), way, key=lambda w: w[:2])
        ways = further
    cost, edits, marks = min((ways[s] for s in (START, ASSISTANT) if s in ways), key=lambda w: w[:2])
    parts = []
    while marks:
        marks, size = marks
        parts.append(edits[len(edits) - size :])
        edits = edits[: len(edits) - size]
    return cost, parts[::-1]


def changes(turns: str, edits: str, state: int, start: int, before: int) -> tuple[list[dict], int]:
    """The edits that change something, each with its place and its new role; the state after them.

    They are numbered on from ``before``, the number of edits in earlier stretches.
    """
    found, at = [], 0
    for n, edit in enumerate(edits, before):
        following, role = NEXT[state]
        if edit != "K":
            found.append({"place": start + at, "step": n, "edit": edit, "role": None if edit == "D" else ROLES[role]})
        if edit == "K" and turns[at].lower() == "s":
            state = SYSTEM
        elif edit != "D":
            state = following
        at += edit != "I"
    return found, state


def crossings_of(turns: Column) -> Column:
    """What ``crossings`` finds for a column of stretches."""
    kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))

    @F.arrow_udf("array<struct<begin: int, end: int, cost: bigint, edits: string>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, list[dict]] = {}  # most stretches are short and look like others
        for batch in batches:
            if len(known) > 20_000:
                known.clear()
            stretches = batch.to_pylist()
            known.update((s, crossings(s)) for s in set(stretches).difference(known))
            yield pa.array([known[s] for s in stretches], kind)

    return found(turns)


def repairs_of(stretches: Column) -> Column:
    """Cost, edits, changes and illegal pairs of conversations, from the stretches of each."""
    change = pa.struct([("place", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
    kind = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("changes", pa.list_(change))])

    def repair_one(own: list[dict]) -> dict:
        cost, parts = joined(own)
        found, state, before = [], START, 0
        for s, edits in zip(own, parts):
            more, state = changes(s["turns"], edits, state, s["place"], before)
            found += more
            before += len(edits)
        illegal = sum(pair not in SOUND_PAIRS for pair in pairwise("".join(s["roles"] for s in own)))
        return {"illegal": illegal, "cost": cost, "audit": "".join(parts), "changes": found}

    @F.arrow_udf(
        "struct<illegal: bigint, cost: bigint, audit: string,"
        " changes: array<struct<place: bigint, step: bigint, edit: string, role: string>>>"
    )
    def found(conversations: pa.Array) -> pa.Array:
        return pa.array([repair_one(c.as_py()) for c in conversations], kind)

    return found(stretches)


def in_order(turns: DataFrame) -> DataFrame:
    """All turns with their ``place`` in the order of all conversations, stored.

    Turns are dealt by ranges of their order, so a long conversation spreads over tasks.
    """
    text, role = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role, text)
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(8)))
    path = scratch_path(turns.sparkSession, "turns_in_order")
    placed = dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def with_faults(placed: DataFrame) -> DataFrame:
    """Adds the first ``fault`` of each turn: blank, duplicate, truncated or null."""
    rows = placed.withColumn("content", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    again = rows.groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(last == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    return rows.join(again, "content", "left").withColumn("fault", fault).drop("content", "first")


def turn_letter(role: Column, fault: Column) -> Column:
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(role)).otherwise(role)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report and the repaired turns of the conversations in ``turns``.

    The report has a row per ``conv_id``: numbers missing among the turns (``gaps``),
    faults by kind, ``illegal`` pairs of neighbouring roles, and the ``cost`` and
    initials (``audit``) of the edits. Repaired turns have ``conv_id``, ``role``,
    ``text``, and ``place`` and ``step`` for their order.
    """
    placed = in_order(turns)
    path = scratch_path(turns.sparkSession, "turn_faults")
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    with_faults(placed).select("conv_id", "turn", "place", role.alias("role"), "fault").write.parquet(path)
    faults = turns.sparkSession.read.parquet(path)

    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    kinds = ("blank", "duplicate", "truncated")
    numbers = faults.groupBy("conv_id", "turn").agg(*map(count, kinds)).groupBy("conv_id")
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = numbers.agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *(F.sum(k).alias(k) for k in kinds))

    letters = F.array_sort(F.collect_list(F.struct("place", "role", turn_letter(F.col("role"), F.col("fault")).alias("turn"))))
    stretches = faults.groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch")).agg(letters.alias("letters"))
    searched = stretches.select(
        "conv_id",
        F.col("letters")[0]["place"].alias("place"),
        F.array_join("letters.role", "").alias("roles"),
        F.array_join("letters.turn", "").alias("turns"),
    ).withColumn("crossings", crossings_of("turns"))
    whole = searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "roles", "turns", "crossings"))).alias("stretches"))
    path = scratch_path(turns.sparkSession, "repairs")
    whole.select("conv_id", repairs_of("stretches").alias("found")).select("conv_id", "found.*").write.parquet(path)
    repairs = turns.sparkSession.read.parquet(path)

    found = repairs.drop("changes").withColumnRenamed("conv_id", "own_id")
    report = counts.join(found, F.col("conv_id").eqNullSafe(F.col("own_id"))).drop("own_id")
    return report, repaired(placed, repairs.select("conv_id", F.explode("changes").alias("change")).select("conv_id", "change.*"))


def repaired(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after their edits."""
    inserted = edits.where("edit = 'I'").select("conv_id", "place", "step", "role", F.lit("").alias("text"))
    own = edits.where("edit <> 'I'").select("place", "edit", F.col("role").alias("new_role"))
    kept = placed.join(own, "place", "left").where("edit is null or edit <> 'D'")
    after_inserted = F.lit(2**63 - 1).alias("step")
    return kept.select("conv_id", "place", after_inserted, F.coalesce("new_role", "role").alias("role"), "text").unionByName(inserted)


def digests(repaired_turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as lines of ``role:text``, read turn by turn."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest, line, done = None, None, "", []

        def written() -> pa.RecordBatch:
            ids, found = zip(*done) if done else ((), ())
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "repaired_sha256"])

        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != own:
                    if digest:
                        done.append((own, digest.hexdigest()))
                    own, digest, line = conv_id, hashlib.sha256(), ""
                digest.update(f"{line}{role}:{text}".encode())
                line = "\n"
            yield written()
        if digest:
            done.append((own, digest.hexdigest()))
            yield written()

    dealt = repaired_turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return dealt.select("conv_id", "role", "text").mapInArrow(read, "conv_id bigint, repaired_sha256 string")
