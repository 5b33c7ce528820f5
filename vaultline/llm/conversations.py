"""Repair the structure of conversations: an optional system message, then turns of user and assistant.

Messages that are blank, repeated or cut off have a fault.  The cheapest edits that
leave a well-formed conversation are found by dynamic programming over runs of
equal messages: the costs of one message between the states of the conversation so
far form a min-plus matrix, and a run of any length is passed with its binary
powers.  Then the choices are unrolled message by message.

Edits, by their letter in the audit: D deletes a message, I inserts an empty one, K
keeps one and R gives one the other role.

A conversation is followed in order by one task, however long it is, as its audit is
one text.  Of the messages only one letter each is held; the texts flow by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5  # costs; the last is added for a cut-off message that stays
# What the conversation so far ends with: nothing, the system message, a user's or an assistant's message.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the state after a new message of the role whose turn it is
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)  # costs of the messages that are missing at the end
NEVER = 1 << 60
BLOCK = 1024  # messages of a run whose costs are held at once
WHITE = " \t\n\x0b\x0c\r"
OUTPUT_CHARS = 8 << 20

Matrix = tuple[tuple[int, ...], ...]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit that deals with one message."""
    yield "D", DELETE, state
    if symbol != "gone":
        extra = CUT_OFF if symbol[1:] else 0
        if (state, symbol[0]) in KEPT:
            yield "K", extra, KEPT[state, symbol[0]]
        yield "R", REROLE + extra, FOLLOWING[state]


@lru_cache(maxsize=None)  # nine symbols, and one power for each bit of a length
def _power(symbol: str, bit: int) -> Matrix:
    """Least costs from state to state over 2**bit messages, with insertions before each."""
    if bit:
        half = _power(symbol, bit - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        costs = [NEVER] * 4
        for inserted in range(3):  # a third insertion would return to the state after the first
            for _, cost, then in _edits(symbol, state):
                costs[then] = min(costs[then], cost + INSERT * inserted)
            state = FOLLOWING[state]
        rows.append(tuple(costs))
    return tuple(rows)


def _before(symbol: str, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs to the end from each state before a run, given those after it."""
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, bit))
    return after


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, str]:
    """The least cost and the letters of the edits; of equally cheap ones the first in ASCII order.

    A symbol is ``gone`` for a message that must be deleted, else the initial of
    its role (``-`` for unknown ones), followed by ``t`` if it is cut off.
    """
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    costs = [AT_END]
    for symbol, length in reversed(runs):
        costs.append(_before(symbol, length, costs[-1]))
    total, state, letters = costs.pop()[EMPTY], EMPTY, []
    for symbol, length in runs:
        after = costs.pop()
        while length:
            block = min(length, BLOCK)
            length -= block
            steps = [_before(symbol, length, after)]
            for _ in range(block):
                steps.append(_before(symbol, 1, steps[-1]))
            for here, then in pairwise(reversed(steps)):
                edit = None
                while edit is None:
                    cheapest = [e for e in _edits(symbol, state) if e[1] + then[e[2]] == here[state]]
                    if INSERT + here[FOLLOWING[state]] == here[state] and not (cheapest and cheapest[0][0] == "D"):
                        letters.append("I")
                        state = FOLLOWING[state]
                    else:
                        edit = cheapest[0]
                letters.append(edit[0])
                state = edit[2]
    return total, "".join(letters) + "I" * (AT_END[state] // INSERT)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few megabytes; the last column decides on the size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 100 + len(row[-1] or "")
        if chars > OUTPUT_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _audit(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One row per conversation from (conv_id, turn, initial, fault) in order."""
    for conv_id, messages in groupby(rows, itemgetter(0)):
        faults, gaps, illegal, last_turn, last = {"b": 0, "d": 0, "t": 0, "": 0}, 0, 0, None, None

        def symbols() -> Iterator[str]:
            nonlocal gaps, illegal, last_turn, last
            for _, turn, initial, fault in messages:
                faults[fault] += 1
                if last_turn is not None and turn != last_turn:
                    gaps += turn - last_turn - 1
                illegal += last is not None and last + initial not in ("su", "ua", "au")
                last_turn, last = turn, initial
                yield "gone" if fault in ("b", "d") else (initial if initial and initial in "sua" else "-") + fault

        cost, audit = cheapest_edits(symbols())
        yield conv_id, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit


def _messages(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the text's digest, which orders messages that share a turn and a role."""
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]).withColumn(
        "digest", F.unhex(F.md5(F.col("text").cast("binary"))))


def audit_conversations(messages: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``messages`` has conv_id, turn, role and text; other columns are ignored.  One row
    per conv_id: gaps (turns missing between the first and the last), blank, duplicate
    and truncated (messages whose first fault is that), illegal (neighbours whose roles
    may not follow each other), cost and audit.  Messages without a turn come first; of
    the same turn, they are in order of role and of a digest of the text, so exact
    copies are neighbours.  NULL roles and texts count as empty; messages without a
    conv_id form one conversation; an empty table gives an empty result.
    """
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    marked = _messages(messages).select("conv_id", "turn", "role", "digest", end.alias("end")).repartition("conv_id")
    # The rows of a conversation are together already, so this window sorts them and moves none.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("end") == "", "b").when(copy, "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("")
    ordered = marked.withColumn("fault", fault).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")
    kind = T.StructType([messages.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], T.StructField("audit", T.StringType())])
    schema = to_arrow_schema(kind)
    return ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(
        lambda batches: _batches(_audit(_rows(batches)), schema), kind)


def _beside(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages of each conversation in order, after a row with its audit."""
    audits = audits.select("conv_id", F.struct(*[c for c in audits.columns if c != "conv_id"]).alias("audit"))
    return _messages(messages).unionByName(audits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest").select(
        "conv_id", "turn", "role", "text", "audit")


def _repaired(audit: str, messages: Iterator[tuple]) -> Iterator[tuple]:
    """(turn, edit, role, text) of the messages that a conversation has after its edits."""
    state = EMPTY
    for letter in audit:
        turn, role, text = (None, "", "") if letter == "I" else next(messages)[1:4]
        if letter == "D":
            continue
        state = KEPT[state, role[:1]] if letter == "K" else FOLLOWING[state]
        yield turn, letter, role if letter == "K" else ROLES[state], text


def repair_conversations(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages after the edits of ``audit_conversations``: conv_id, position (from 0), turn, edit, role and text.

    Inserted messages have no turn and an empty text.  Conversations of which nothing can be kept have no rows.
    """
    kind = T.StructType([messages.schema["conv_id"], *[T.StructField(c, t) for c, t in (
        ("position", T.LongType()), ("turn", T.LongType()), ("edit", T.StringType()), ("role", T.StringType()),
        ("text", T.StringType()))]])
    schema = to_arrow_schema(kind)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(0))
        return _batches(((conv_id, position, *message) for conv_id, rows in groups
                         for position, message in enumerate(_repaired(next(rows)[4]["audit"], rows))), schema)

    return _beside(messages, audits).mapInArrow(repair, kind)


def fingerprint_repairs(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """``audits`` with repaired_sha256: the SHA-256 of each repaired conversation, written as lines ``role:text``.

    It tells whether two runs repaired a conversation alike, without comparing the texts.
    """
    kind = T.StructType([*audits.schema, T.StructField("repaired_sha256", T.StringType())])
    schema = to_arrow_schema(kind)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            audit, total = next(rows)[4], hashlib.sha256()
            for position, (_, _, role, text) in enumerate(_repaired(audit["audit"], rows)):
                total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conv_id, *audit.values(), total.hexdigest()

    return _beside(messages, audits).mapInArrow(lambda batches: _batches(digest(batches), schema), kind)
