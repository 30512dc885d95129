"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each turn has a signature letter for its role and
fault. Signatures are read from the end into an automaton whose nodes stand for
all endings, of any conversation, that leave the same choices. A node holds, for
each state of the turn grammar, the cost to go and the first edit of the best
audit, which goes on at the next node; both are worked out once per node.

Edits are Keep, Rerole (to user or assistant), Delete and Insert (an empty user or
assistant turn). An audit lists their initials; of equally cheap audits the first
in ASCII order counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import materialize, scratch_path

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\f\r"

# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
_EXPECTED = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
_KEEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


@dataclass(frozen=True)
class Node:
    """Endings that leave the same choices: per state the cost above the cheapest one, and the first edit."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]


END = Node((0, 2 * INSERT, INSERT, 0), ("", "I", "I", ""))


@cache
def before(letter: str, onward: Node) -> tuple[int, Node]:
    """The node of an ending with one more turn in front, and how much its cheapest cost rises.

    ``letter`` is the role's initial, in upper case for a truncated turn, or x for one that has to go.
    """
    best = []
    for state, (_, reached) in _EXPECTED.items():
        options = [(DELETE + onward.costs[state], "D")]
        if letter != "x":
            extra = TRUNCATED if letter.isupper() else 0
            options.append((RELABEL + extra + onward.costs[reached], "R"))
            kept = _KEEPS.get((state, letter.lower()))
            if kept is not None:
                options.append((extra + onward.costs[kept], "K"))
        best.append(min(options))
    for _ in best:  # insertions lead to another state of the same node
        best = [min(b, (INSERT + best[_EXPECTED[state][1]][0], "I")) for state, b in enumerate(best)]
    least = min(cost for cost, _ in best)
    return least, Node(tuple(cost - least for cost, _ in best), tuple(edit for _, edit in best))


def repair(signature: str) -> tuple[int, str, list[int | None], list[str | None]]:
    """(cost, audit, turns, roles) of the cheapest repair.

    ``turns`` has the number of each turn that is in the result, None for an
    inserted one; ``roles`` has its new role, None if it stays.
    """
    path, cost = [END], 0
    for letter in reversed(signature):
        rise, node = before(letter, path[-1])
        path.append(node)
        cost += rise
    cost += path[-1].costs[0]
    audit, turns, roles, state, at = [], [], [], 0, 0
    while edit := path[len(signature) - at].edits[state]:
        audit.append(edit)
        if edit != "D":
            kept = edit == "K"
            role, reached = (None, _KEEPS[state, signature[at].lower()]) if kept else _EXPECTED[state]
            turns.append(None if edit == "I" else at)
            roles.append(role)
            state = reached
        at += edit != "I"
    return cost, "".join(audit), turns, roles


@dataclass
class Repaired:
    """``conversations``: one row each with its faults, cost and audit. ``turns``: the repaired turns in order."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repaired:
    """Find the faults of every conversation and repair it at the least cost.

    Turns are ordered by ``turn``, nulls first, then role and text. A null role or
    text counts as one space, rows with a null conversation as one conversation.
    Each turn's first fault counts: blank, duplicate (same role and text as an
    earlier turn) or truncated (its last word doesn't end in . ! or ?).

    ``conversations`` has (conversation, gaps, blank, duplicate, truncated, illegal,
    cost, audit): ``gaps`` are missing turn numbers, ``illegal`` neighbours whose
    roles can't follow each other. ``turns`` has (conversation, position, role, text).
    Other columns play no part. Of a conversation only a few bytes a turn meet in
    one task; its texts stay spread.
    """
    said = lambda c: F.coalesce(F.col(c), F.lit(" "))
    ordered = rows.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), said(role).alias("role"), said(text).alias("text"))
    path = scratch_path(rows.sparkSession, "ordered-turns")
    order = ["conv", "turn", "role", "text"]
    ordered.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    ordered = rows.sparkSession.read.parquet(path)

    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    marked = materialize(ordered.select("conv", "place", "turn", "role", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), F.sha2("text", 256).alias("digest")))
    first = marked.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")
    )
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    turns = marked.join(first, "place", "left").withColumn("fault", fault).withColumn("letter", letter)
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    whole = turns.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("place", "turn", "initial", "letter"))).alias("rows"),
        (F.max("turn") - F.min("turn") + 1).alias("span"), count("blank"), count("duplicate"), count("truncated"),
    )
    pairs = F.zip_with("initials", F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    whole = whole.withColumn("initials", F.col("rows.initial")).select(
        "conv", "blank", "duplicate", "truncated",
        F.coalesce(F.col("span") - F.size(F.array_compact(F.array_distinct("rows.turn"))), F.lit(0)).cast("long").alias("gaps"),
        F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.col("rows.place").alias("places"), F.array_join("rows.letter", "").alias("signature"),
    )
    fields = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair(s) for s in batch.column("signature").to_pylist()]
            cost, audit, kept, roles = zip(*found) if found else ([], [], [], [])
            places = [[None if i is None else own[i] for i in k] for own, k in zip(batch.column("places").to_pylist(), kept)]
            columns = [pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(places, pa.list_(pa.int64())), pa.array(roles, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f) for f in fields), *columns], names=[*fields, "cost", "audit", "places", "roles"])

    kind = dict(ordered.dtypes)["conv"]
    longs = ", ".join(f"{f} long" for f in fields[1:])
    solved = materialize(whole.mapInArrow(run, f"conv {kind}, {longs}, cost long, audit string, places array<long>, roles array<string>"))

    steps = solved.select("conv", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "step"))
    steps = steps.select("conv", "position", F.col("step.places").alias("place"), F.col("step.roles").alias("new_role"))
    repaired = steps.where("place IS NOT NULL").join(ordered.select("place", "role", "text"), "place").select(
        "conv", "position", F.coalesce("new_role", "role").alias("role"), "text"
    )
    inserted = steps.where("place IS NULL").select("conv", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    named = lambda df: df.withColumnRenamed("conv", conversation)
    return Repaired(named(solved.select(*fields, "cost", "audit")), named(repaired.unionByName(inserted)))
