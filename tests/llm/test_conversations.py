"""Repair of conversations that are made up for the tests, against a search over all edits."""

from __future__ import annotations

import heapq
import itertools
import random
import re

import pytest

from vaultline.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest string"


def _search(symbols: list[str]) -> tuple[int, str]:
    """The cheapest edits, of equally cheap ones the first in ASCII order, by trying them in that order."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, done, roles = heapq.heappop(heap)
        if done == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", done, roles + role))
        if done < len(symbols):
            symbol = symbols[done]
            heapq.heappush(heap, (cost + 2, audit + "D", done + 1, roles))
            if symbol != "gone":
                extra = 5 * (len(symbol) > 1)
                heapq.heappush(heap, (cost + extra, audit + "K", done + 1, roles + symbol[0]))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", done + 1, roles + role))


def test_edits_equal_a_search_over_all():
    kinds = ["s", "u", "a", "-", "st", "ut", "at", "-t", "gone"]
    rng = random.Random(3)
    cases = [list(c) for n in range(4) for c in itertools.product(kinds, repeat=n)]
    cases += [rng.choices(kinds, k=rng.randrange(4, 9)) for _ in range(300)]
    for symbols in cases:
        assert conversations.cheapest_edits(symbols) == _search(symbols), symbols


def test_long_runs():
    # A run longer than a block: every second message takes the other role.
    assert conversations.cheapest_edits(["u"] * 5000) == (2500, "KR" * 2500)
    assert conversations.cheapest_edits(["u", *["gone"] * 3001, "a"]) == (6002, "K" + "D" * 3001 + "K")


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(1, 0, "system", "Be kind.", None, "x"), (1, 1, "user", "Hello there.", "x", None), (1, 2, "user", "Hi!", "x", "x"),
            (2, 0, "user", " \t", "x", "x"), (2, 4, "user", "Why?", "x", "x"), (2, 4, "user", "Why?", "x", "x"),
            (2, 5, "assistant", "Because it is", "x", "x"), (2, 6, "assistant", "So.\n", "x", "x"),
            (None, None, None, None, None, None), (None, 3, "tool", "Done.", "x", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_audit_and_repair(messages):
    audits = conversations.audit_conversations(messages)
    # Conversation 2: the blank and the repeated message go, and so does the one that is cut off.
    assert {r["conv_id"]: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 1, 1, "KKR"), 2: (3, 1, 1, 1, 3, 6, "DKDDK"), None: (0, 1, 0, 0, 1, 4, "DD")}
    repaired = conversations.repair_conversations(messages, audits).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in repaired] == [
        (1, 0, 0, "K", "system", "Be kind."), (1, 1, 1, "K", "user", "Hello there."), (1, 2, 2, "R", "assistant", "Hi!"),
        (2, 0, 4, "K", "user", "Why?"), (2, 1, 6, "K", "assistant", "So.\n")]


def test_fingerprints_are_those_of_the_repaired_texts(messages):
    import hashlib

    audits = conversations.audit_conversations(messages)
    lines: dict = {1: [], 2: [], None: []}
    for r in conversations.repair_conversations(messages, audits).orderBy("conv_id", "position").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    got = {r["conv_id"]: r["repaired_sha256"] for r in conversations.fingerprint_repairs(messages, audits).collect()}
    assert got == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}


def test_no_messages(messages):
    none = messages.where("false")
    audits = conversations.audit_conversations(none)
    assert audits.count() == conversations.repair_conversations(none, audits).count() == 0
