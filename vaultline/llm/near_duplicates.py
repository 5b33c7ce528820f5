"""Find texts whose word shingles have a Jaccard similarity of at least a given percentage.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, 2006).  Sets
are grouped by bands of size.  Two sets of a band that are similar enough differ
in at most k elements.  The feature domain is split into first-level parts, so
many that one of them holds at most one difference, and each of these into three
cells; two of the three are then free of differences.  Enumerating the pairs of
cells therefore gives two similar sets at least one signature in common: no
similar pair is missed.

Sets that share a signature meet at the smallest of them, in blocks of bounded
size.  First only their parity sketches are sent there (Mitzenmacher, Pagh and
Pham, 2014): two sets differ in at least as many elements as their sketches in
bits, so a set whose sketch is too far from all others of its block has no
partner there.  What remains is compared exactly.  Equal sets count as one
throughout, so thousands of copies cost no more than one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.components import connected_components, release_shuffles
from vaultline.llm.text import Words, mixed, slices, sums, windows
from vaultline.session import checkpoint_root

# Each band's largest size is about 4/3 of the band's below.
BAND_RATIO = 0.75
# Domains tried for sets with an empty signature; beyond the last, empty signatures count like others.
DOMAINS = 4
# Bytes of an element's hash that are compared: two different shingles of a pair of texts of a million words each
# agree by chance in one pair of 280.
ELEMENT_BYTES = 6
# A block of sets to compare holds at most so many sets and about so many elements.
BLOCK_SETS, BLOCK_ELEMENTS = 2048, 1_000_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` lower-cased words of each text: hashes, and where each text's begin.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    words = Words(texts, lower=True)
    hashes, owner, n = words.hashes(), words.owners(), words.counts
    run, first = windows(hashes, words.starts, size)
    row = owner[first]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        place = np.arange(len(hashes)) - words.starts[owner]
        whole = sums(mixed(hashes + place.astype(np.uint64)).view(np.int64), words.starts)[short].view(np.uint64)
        run, row = np.concatenate([run, mixed(whole)]), np.concatenate([row, short])
    order = np.argsort(run)
    order = order[np.argsort(row[order], kind="stable")]
    run, row = run[order], row[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (row[1:] != row[:-1])
    return run[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def band_sizes(largest: int) -> np.ndarray:
    """The largest size of each band, up to the band after the one that holds ``largest``."""
    tops = [1]
    while len(tops) < 2 or tops[-2] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] / BAND_RATIO)))
    return np.array(tops)


def signatures(elements: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set index, signature) so that sets with a similarity of ``percent`` or more share one, unless equal."""
    n = np.diff(starts)
    tops = band_sizes(int(n.max(initial=1)) * 100 // percent)
    # A set belongs to its own band and to all above it up to that of the largest similar set.
    band = np.searchsorted(tops, n)
    more = np.where(n > 0, np.searchsorted(tops, n * 100 // percent) - band + 1, 0)
    sets = np.repeat(np.arange(len(n)), more)
    bands = band[sets] + np.arange(len(sets)) - np.repeat(np.cumsum(more) - more, more)
    # Differing elements of two similar sets of at most the band's largest size.
    most = 2 * tops[bands] * (100 - percent) // (100 + percent)
    sets, bands, most = sets[most > 0], bands[most > 0], most[most > 0]  # no difference allowed: only equal sets
    # Another domain only helps in bands where few sets have an empty signature; elsewhere nearly all would go on.
    parts = most // 2 + 1
    retried = 3 * parts * np.exp(-BAND_RATIO * percent / 100 * tops[bands] * 2 / 3 / parts) < 0.5
    found_sets, found = [], []
    for domain in range(DOMAINS):
        if not len(sets):
            break
        parts = most // 2 + 1  # more than most / 2, so one part holds at most one difference
        base = np.concatenate([[0], np.cumsum(3 * parts)])
        each = np.repeat(np.arange(len(sets)), n[sets])
        own = elements[np.repeat(starts[sets] - np.concatenate([[0], np.cumsum(n[sets])[:-1]]), n[sets]) + np.arange(
            len(each))]
        own = mixed(own + np.uint64(domain + 1))
        cell = base[each] + ((own >> np.uint64(32)) % (3 * parts[each]).astype(np.uint64)).astype(np.int64)
        total = np.zeros(base[-1], np.uint64)
        np.add.at(total, cell, mixed(own))
        filled = np.bincount(cell, minlength=base[-1]) > 0
        part_set = np.repeat(np.arange(len(sets)), parts)
        tag = (np.arange(len(part_set)) - (base[part_set] // 3)).astype(np.uint64) * np.uint64(DOMAINS) + np.uint64(domain)
        tag = mixed(tag * np.uint64(1024) + bands[part_set].astype(np.uint64))
        empty = np.zeros(len(sets), bool)
        for k, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
            signature = mixed(total[i::3] * np.uint64(0x9E3779B97F4A7C15) + total[j::3] + tag + np.uint64(k))
            full = filled[i::3] | filled[j::3]
            keep = full | ~retried[part_set] if domain < DOMAINS - 1 else np.ones(len(full), bool)
            empty[part_set[~full]] = True
            found.append(signature[keep])
            found_sets.append(sets[part_set[keep]])
        # Two sets may agree in empty cells only; both then have some and meet again in another domain.
        empty &= retried
        sets, bands, most, retried = sets[empty], bands[empty], most[empty], retried[empty]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(found_sets), np.concatenate(found)


def packed(elements: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each set as a byte string with ``ELEMENT_BYTES`` of every element."""
    data = elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :ELEMENT_BYTES]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((starts * ELEMENT_BYTES).astype(np.int32)),
                                                                pa.py_buffer(np.ascontiguousarray(data))])


def unpacked(sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The elements of packed sets, one set after the other, and where each begins."""
    data = np.frombuffer(b"".join(sets), np.uint8).reshape(-1, ELEMENT_BYTES)
    elements = np.zeros((len(data), 8), np.uint8)
    elements[:, :ELEMENT_BYTES] = data
    return elements.view("<u8").ravel(), np.cumsum([0, *(len(s) // ELEMENT_BYTES for s in sets)])


def parity_sketches(elements: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A bit string per set, one to two bits long for each element: bit k tells if an odd number of elements fall on k."""
    n = np.diff(starts)
    width = np.int64(1) << np.ceil(np.log2(np.maximum(n, 64))).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(width)])
    owner = np.repeat(np.arange(len(n)), n)
    place = base[owner] + (elements & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(place, minlength=base[-1]) & 1).astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((base // 8).astype(np.int32)), pa.py_buffer(bits)])


def may_be_similar(sketches: list[bytes], n: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block, given by its sketch and size, whether another one of the block can be similar."""
    width = min(map(len, sketches))
    # Positions are hashes modulo a power of two, so the halves of a longer sketch add up to the shorter one.
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, width), axis=0) for s in sketches])
    if len(n) == 2:
        differing = np.bitwise_count(bits[0] ^ bits[1]).sum(dtype=np.int64)
        return np.full(2, differing * (100 + percent) <= n.sum() * (100 - percent))
    signs = 1 - 2 * np.unpackbits(bits, axis=1).astype(np.float32)
    differing = (8 * width - signs @ signs.T) / 2
    close = differing * (100 + percent) <= (n[:, None] + n[None, :]) * (100 - percent)
    np.fill_diagonal(close, False)
    return close.any(axis=1)


def similar_links(elements: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (set, earlier set) that connect all sets of a block that are similar, directly or through others."""
    n = np.diff(starts)
    if len(n) == 2:
        common = len(elements) - len(np.unique(elements))
        return [(1, 0)] if 100 * common >= percent * (len(elements) - common) else []
    owner = np.repeat(np.arange(len(n)), n)
    _, column, times = np.unique(elements, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # an element of one set only is in no intersection
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((len(n), len(n)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        members = np.zeros((len(n), min(width, int(column[-1]) + 1 - first)), np.float32)
        members[owner[a:b], column[a:b] - first] = 1
        common += members @ members.T
    similar = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    links, left = [], np.ones(len(n), bool)
    for root in range(len(n)):
        if not left[root]:
            continue
        left[root], reached = False, [root]
        while reached:
            new = np.flatnonzero(similar[reached.pop()] & left)
            left[new] = False
            reached += new.tolist()
            links += [(k, root) for k in new.tolist()]
    return links


def _keys(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    total = sums(mixed(elements).view(np.int64), starts).view(np.uint64)
    return mixed(total + np.diff(starts).astype(np.uint64))


def _described(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_key, sketch) per row."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            elements, starts = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(np.diff(starts), pa.int64()),
                 pa.array(_keys(elements, starts).view(np.int64)), parity_sketches(elements, starts)],
                ["doc_id", "row_key", "n_shingles", "set_key", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"doc_id {kind}, row_key long, n_shingles long, set_key long, sketch binary")


def _signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(set_key, signature) rows; a task gives those of equal sets once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in slices(batches):
            elements, starts = shingle_sets(batch.column("text"), size)
            key = _keys(elements, starts)
            _, first = np.unique(key, return_index=True)
            new = np.zeros(len(key), bool)
            new[first] = ~np.isin(key[first], seen)
            seen = np.concatenate([seen, key[new]])
            n = np.diff(starts)
            row, signature = signatures(elements[np.repeat(new, n)], np.concatenate([[0], np.cumsum(n * new)]), percent)
            # Rows of one set next to each other compress better in the shuffle.
            order = np.argsort(row, kind="stable")
            row, signature = row[order], signature[order]
            # 48 bits of a signature are enough: sets that meet by chance are told apart below.
            yield pa.RecordBatch.from_arrays([pa.array(key[row].view(np.int64)), pa.array((signature >> np.uint64(16)).view(np.int64))],
                                             ["set_key", "signature"])

    return docs.select("text").mapInArrow(sign, "set_key long, signature long")


def _per_unit(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """``work`` applied to the sets of each (meeting, unit), each set given once."""
    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_of = [], None

        def result() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            _, first = np.unique(table.column("set_key").to_numpy(), return_index=True)  # a row may be repeated
            return work(table.take(pa.array(first)) if len(first) < table.num_rows else table)

        for batch in batches:
            if not batch.num_rows:
                continue
            of = np.stack([batch.column(c).to_numpy() for c in ("meeting", "unit")])
            cuts = [0, *(np.flatnonzero((of[:, 1:] != of[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if held and held_of != tuple(of[:, a]):
                    yield result()
                    held = []
                held.append(batch.slice(a, b - a))
                held_of = tuple(of[:, a])
        if held:
            yield result()

    return rows.repartition("meeting", "unit").sortWithinPartitions("meeting", "unit", "set_key").mapInArrow(applied, schema)


def _verified_links(docs: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    """(set_key, other_key) links that connect similar sets."""
    met = _signed(docs, size, percent).withColumn("meeting", F.min("set_key").over(Window.partitionBy("signature"))).where(
        "set_key != meeting").select("meeting", "set_key").distinct().checkpoint()
    release_shuffles(docs.sparkSession)  # the signatures take more room than all that follows
    met = met.unionByName(met.select("meeting", F.col("meeting").alias("set_key")).distinct())

    # One text for each set that has a candidate.
    wanted = described.join(met.select("set_key").distinct(), "set_key").groupBy("set_key").agg(
        F.min("row_key").alias("wanted_row"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch")).checkpoint()

    # Larger meetings are cut into blocks; each pair of blocks is a task's work, and holds all pairs of its sets.
    sizes = met.join(wanted, "set_key").groupBy("meeting").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_ELEMENTS)).alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != block)
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda k: F.least(k, block) * F.col("blocks") + F.greatest(k, block)))
    units = met.join(sizes, "meeting").select("meeting", "set_key", F.explode(pairs).alias("unit"))

    def sifted(table: pa.Table) -> pa.RecordBatch:
        near = np.zeros(table.num_rows, bool)
        if table.num_rows > 1:
            near = may_be_similar(table.column("sketch").to_pylist(), table.column("n_shingles").to_numpy(), percent)
        rows = table.select(["meeting", "unit", "set_key"]).filter(pa.array(near)).combine_chunks()
        return pa.RecordBatch.from_arrays([c.combine_chunks() for c in rows.columns], rows.column_names)

    left = _per_unit(units.join(wanted.select("set_key", "n_shingles", "sketch"), "set_key"), sifted,
                     "meeting long, unit long, set_key long").checkpoint()
    release_shuffles(docs.sparkSession)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            elements, starts = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), packed(elements, starts)], ["set_key", "elements"])

    chosen = wanted.join(left.select("set_key").distinct(), "set_key").select("set_key", "wanted_row")
    sets = docs.join(chosen, F.col("row_key") == F.col("wanted_row")).select("set_key", "text").mapInArrow(
        listed, "set_key long, elements binary").checkpoint()
    release_shuffles(docs.sparkSession)  # the texts are not needed any more, and a set may go to many meetings

    def compared(table: pa.Table) -> pa.RecordBatch:
        keys = table.column("set_key").to_numpy()
        found = np.array(similar_links(*unpacked(table.column("elements").to_pylist()), percent), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(keys[found[:, k]]) for k in (0, 1)], ["set_key", "other_key"])

    return _per_unit(left.join(sets, "set_key"), compared, "set_key long, other_key long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Two texts are linked when their sets of lower-cased word shingles have a
    Jaccard similarity of at least ``percent`` percent; ``component_id`` is the
    smallest id that links reach, the row's own id included.  A text with fewer
    words than a shingle has one shingle, all its words.  NULL texts and texts
    without words have no shingles and are linked with nothing.  Repeated rows
    belong together, also those without an id; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    # Ids may be missing or shared; id and text together tell which row to fetch.  The constant keeps the two apart.
    source = source.withColumn("row_key", F.xxhash64("doc_id", F.lit(0), "text"))
    described = _described(source, shingle_words).checkpoint()
    roots = connected_components(_verified_links(source, described, shingle_words, percent))
    own = described.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root"))
    smallest = own.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    joined = own.join(smallest, (own["root"] == smallest["root"]) & (own["n_shingles"] > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % similar."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), 3, 90)
