"""Pack tokenized documents into training sequences of a fixed length.

Each document becomes its token ids and an end token.  Longer ones than a
sequence are cut into full pieces and a rest.  Pieces are placed by the
sum-of-squares rule: a piece goes into the open sequence (or a new one) that
leaves the smallest sum, over all gap sizes, of the squared number of open
sequences with that gap.  This keeps gaps of every size at hand, so nearly all
sequences end up full.

Pieces are dealt out at random to groups of a fixed mean size, and each group
is packed by one task; the number of groups grows with the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import Words, slices
from vaultline.llm.tokens import WordEncoder, read_tokenizer
from vaultline.session import checkpoint_root

END_TOKEN = 1
GROUP_PIECES = 50_000
# The share of pieces, the shortest, that is placed last and closes remaining gaps.
LAST_SHARE = 0.1


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32) for each piece of at most ``capacity`` tokens of each document.

    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit integers.  A
    NULL or empty text has one piece that holds the end token only.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for batch in slices(batches):
            ids, starts = encoder.encode(Words(batch.column("text")), END_TOKEN)
            ids = ids.astype("<u4", copy=False)
            n_pieces = -(-np.diff(starts) // capacity)
            row = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            start = piece * capacity
            first = starts[:-1][row] + start
            length = np.minimum(capacity, starts[1:][row] - first)
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(first.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (numbered from 0) and the offset there of each piece, placed in the given order.

    Ties go to the smallest gap that fits.
    """
    open_gaps = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, never = 0, np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        # Change of the sum of squares when a gap g >= size becomes g - size; gap 0 is closed and counts nothing.
        change = 2 * open_gaps[: capacity - size + 1] + 1
        change[0] = 0
        change[:-1] -= 2 * open_gaps[size:-1] - 1
        change[:-1][open_gaps[size:-1] == 0] = never
        gap = int(np.argmin(change)) + size
        if gap == capacity:
            at, made = made, made + 1
        else:
            at = members[gap].pop()
            open_gaps[gap] -= 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            members[gap - size].append(at)
            open_gaps[gap - size] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every token of every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (see
    ``token_pieces``), sequence_id and offset (the piece's place there, without
    gaps from 0).  Other columns of ``docs`` are not read.  Repeated rows are
    packed once each, rows without an id as well; an empty table gives an
    empty result.  ``tokenizer`` is the path of a tokenizer file, by default
    the one in the folder that TOKENIZER_DIR names.
    """
    checkpoint_root(docs.sparkSession)
    # A few numbers per piece; written once, so texts are tokenized once.
    pieces = token_pieces(docs, capacity, tokenizer, id_column, text_column).checkpoint()
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("sequence_group", F.pmod(F.xxhash64("ids_crc32", "doc_id", "piece"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        length, crc = (table.column(c).to_numpy() for c in ("length", "ids_crc32"))
        last = length <= np.quantile(length, LAST_SHARE)
        # The checksum serves as a random order that any rerun finds again.
        order = np.lexsort((crc, np.where(last, -length, 0), last))
        sequence, offset = place(length[order], capacity)
        table = table.take(pa.array(order))
        number = table.column("sequence_group").to_numpy() + groups * sequence
        return table.drop_columns(["sequence_group"]).append_column("sequence_id", pa.array(number, pa.int64())) \
            .append_column("offset", pa.array(offset, pa.int64()))

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("sequence_group").applyInArrow(
        pack, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
