"""Fingerprints of documents that tell which paragraphs differ, with DataFrame functions only.

A paragraph is a line, or a run of ``RUN_WORDS`` words of a longer line; its
digest is a 64-bit hash.  A fingerprint is an invertible Bloom lookup table: each
digest is added to three cells, which keep a count and the XOR of digests and of
their check hashes.  Cells of two versions are subtracted, which cancels what they
share.  A cell left with one digest gives it away; taking that digest out of its
other cells frees more, until nothing is left.  If this gets stuck, too much
differs for the table, and the comparison is repeated with larger ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 16
CELLS = 24
# On average a retry spreads this many digests of both texts over each table, and gives up on a table in these steps.
TABLE_DIGESTS = 8
# A table has at most 63 cells, so that a digest's cells fit the bits of one number.
RETRY_CELLS = (24, 60)
ROUNDS = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; none for NULL and for blank texts."""
    def runs(line: Column) -> Column:
        return _let(F.split(line, " "), lambda words: F.transform(
            F.sequence(F.lit(1), F.size(words), F.lit(RUN_WORDS)), lambda k: F.xxhash64(F.slice(words, k, RUN_WORDS))))

    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.length(F.trim(line)) > 0)
    return F.array_distinct(F.flatten(F.transform(lines, runs)))


def _placed(n: Column, key: Column, cells: int) -> Column:
    """A digest with its check hash and, as bits of ``at``, its three cells, one in each third of the table."""
    third = cells // 3
    bit = lambda mark, k: F.call_function("shiftleft", F.lit(1).cast("long"), (
        F.pmod(F.shiftright(mark, 20 * k), F.lit(third)) + k * third).cast("int"))
    return _let(F.xxhash64(key), lambda mark: F.struct(
        n.alias("n"), key.alias("key"), mark.alias("mark"),
        bit(mark, 0).bitwiseOR(bit(mark, 1)).bitwiseOR(bit(mark, 2)).alias("at")))


def _taken(cell: Column, placed: Column) -> Column:
    """``cell`` without a digest."""
    return F.struct((cell["n"] - placed["n"]).alias("n"), cell["key"].bitwiseXOR(placed["key"]).alias("key"),
                    cell["mark"].bitwiseXOR(placed["mark"]).alias("mark"))


def _without(table: Column, placed: Column) -> Column:
    """A table without the given digests, each taken from its three cells."""
    def left(cell: Column, i: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), i)
        return F.aggregate(F.filter(placed, lambda p: p["at"].bitwiseAND(bit) != 0), cell, _taken)

    return F.transform(table, left)


def lookup_table(digests: Column, cells: int = CELLS, minus: Column | None = None) -> Column:
    """The table of a set of digests, or the difference of two sets' tables."""
    none = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("mark"))
    # Adding a digest is taking it out minus one times.
    placed = F.transform(digests, lambda key: _placed(F.lit(-1), key, cells))
    if minus is not None:
        placed = F.concat(placed, F.transform(minus, lambda key: _placed(F.lit(1), key, cells)))
    return _let(placed, lambda found: _without(F.array_repeat(none, cells), found))


def table_text(table: Column) -> Column:
    """A table as text: each cell's count, digests and check hashes in hexadecimal digits."""
    return F.array_join(F.transform(table, lambda c: F.when(c["n"] == 0, F.lit("")).otherwise(
        F.concat_ws(".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["mark"])))), "|")


def recovered(table: Column, cells: int = CELLS) -> Column:
    """The digests left in a difference of tables: n is 1 if only the first has it, else -1; NULL if too many are."""

    def step(state: Column, _: Column) -> Column:
        pure = F.filter(state["table"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["mark"]))
        single = F.array_distinct(F.transform(pure, lambda c: _placed(c["n"], c["key"], cells)))
        again = _let(single, lambda found: F.struct(
            _without(state["table"], found).alias("table"), F.concat(state["found"], found).alias("found"),
            (F.size(found) > 0).alias("going")))
        return F.when(state["going"], again).otherwise(state)

    nothing = F.filter(F.array(_placed(F.lit(0), F.lit(0).cast("long"), cells)), lambda _: F.lit(False))
    start = F.struct(table.alias("table"), nothing.alias("found"), F.lit(True).alias("going"))
    empty = lambda state: F.forall(state["table"], lambda c: (c["n"] == 0) & (c["key"] == 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.when(
        empty(state), F.transform(state["found"], lambda p: F.struct(p["n"].alias("n"), p["key"].alias("key")))))


def _differing(a: Column, b: Column) -> Column:
    """Recover the differing digests of two sets from ever larger tables, in the end by comparing the sets."""
    def attempt(cells: int) -> Column:
        return recovered(lookup_table(a, cells, minus=b), cells)

    only = lambda x, y, n: F.transform(F.array_except(x, y), lambda k: F.struct(F.lit(n).alias("n"), k.alias("key")))
    return F.coalesce(*map(attempt, RETRY_CELLS), F.concat(only(a, b, 1), only(b, a, -1)))


def differing_digests(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """The digests in which two texts differ, from their fingerprint tables or else from larger ones.

    For the retry the digests of both texts are dealt out by their bits, in two
    steps, to tables that hold a few each, so the work grows with the texts'
    length and not with its square.
    """
    side = F.ceil(F.sqrt((F.size(a) + F.size(b)) / F.lit(TABLE_DIGESTS))).cast("int")

    def dealt(x: Column, y: Column, shift: int, parts: Column, use: Callable[[Column, Column], Column]) -> Column:
        mine = lambda keys, k: F.filter(keys, lambda key: F.pmod(F.shiftright(key, shift), parts) == k)
        return F.flatten(F.transform(F.sequence(F.lit(0), parts - 1), lambda k: _let(
            F.struct(mine(x, k).alias("x"), mine(y, k).alias("y")), lambda part: use(part["x"], part["y"]))))

    retry = _let(side, lambda n: dealt(a, b, 8, n, lambda x, y: dealt(x, y, 36, n, _differing)))
    return F.coalesce(recovered(F.zip_with(table_a, table_b, _taken)), retry)


def likeness(n_a: Column, n_b: Column, differing: Column) -> Column:
    """Shared paragraphs as a share of all different paragraphs of two texts; 1 for two texts without any."""
    both = n_a + n_b
    return F.when(both == 0, F.lit(1.0)).otherwise((both - differing) / (both + differing))


def with_fingerprints(docs: DataFrame, texts: list[str]) -> DataFrame:
    """Add for each text column ``x`` the columns ``x_digests`` and ``x_table``.

    NULL counts as an empty text.  Equal texts get equal tables.  Repeated rows
    and rows without an id are rows like others.
    """
    found = docs.withColumns({f"{x}_digests": paragraph_digests(F.col(x)) for x in texts})
    return found.withColumns({f"{x}_table": lookup_table(F.col(f"{x}_digests")) for x in texts})


def compare_versions(docs: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add ``name``_digests, the digests in which the fingerprinted columns ``a`` and ``b`` differ, and ``name``_likeness."""
    differing = differing_digests(*(F.col(f"{x}_{part}") for part in ("digests", "table") for x in (a, b)))
    return docs.withColumn(f"{name}_digests", differing).withColumn(f"{name}_likeness", likeness(
        F.size(f"{a}_digests"), F.size(f"{b}_digests"), F.size(f"{name}_digests")))
