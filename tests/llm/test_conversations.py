import heapq
import itertools
import re

import pytest

from sparkmine.llm.conversations import repair, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def _cheapest(signature):
    """Least (cost, audit) over all edit sequences, by search."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(signature) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles) in seen or len(roles) > len(signature) + 3:
            continue
        seen.add((at, roles))
        for r in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + r))
        if at < len(signature):
            c = signature[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if c != "x":
                extra = 3 * c.isupper()
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + c.lower()))
                for r in "ua":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + r))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_repair_is_cheapest_and_first_in_order(length):
    for letters in itertools.product("suaoSUAOx" if length < 4 else "suaUx", repeat=length):
        cost, audit, turns, roles = repair("".join(letters))
        assert (cost, audit) == _cheapest("".join(letters)), letters
        result = "".join(r[0] if r else letters[t].lower() for t, r in zip(turns, roles))
        assert SOUND.fullmatch(result)


def test_long_conversation():
    assert repair("ua" * 50_000)[:2] == (0, "K" * 100_000)


# The turns below are made up for the test.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 5, "assistant", "no end"),
    (3, None, None, None), (3, None, "user", " \t\n"), (3, 4, "tool", "Done. \n"),
    (4, 2, "assistant", "Late."), (4, 1, "user", "Early."), (4, 9, "user", "Last."),
    (None, 1, "user", "Whose?"),
]


def test_faults_and_repaired_turns(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "'x' AS conv")
    done = repair_conversations(rows)
    got = {r[0]: tuple(r)[1:] for r in done.conversations.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[2] == (4, 0, 1, 1, 1, 7, "KDK")
    assert got[3] == (0, 2, 0, 0, 2, 12, "DDD")
    assert got[4] == (6, 0, 0, 0, 0, 3, "KKKI")
    assert got[None] == (0, 0, 0, 0, 0, 3, "KI")
    turns = sorted((tuple(r) for r in done.turns.where("conv_id = 4 OR conv_id = 2").collect()))
    assert turns == [
        (2, 0, "user", "One."), (2, 1, "assistant", "no end"),
        (4, 0, "user", "Early."), (4, 1, "assistant", "Late."), (4, 2, "user", "Last."), (4, 3, "assistant", ""),
    ]


def test_no_conversations(spark):
    done = repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert done.conversations.collect() == [] and done.turns.collect() == []
