"""An interpolated modified Kneser-Ney bigram model: counted in Spark, read by workers from mapped files.

Spark counts all words and word pairs of the training texts.  The counts are
written as sorted arrays of hashes, cut into shards, to the folder that all
machines share (``spark.checkpoint.dir``).  Scoring tasks map these files, so the
system's page cache holds what they touch and a worker's own memory does not
grow with the model.  Where the folder is no mounted path, a task maps a nameless
local copy of each file instead.

A pair is kept as 32 hash bits of each word; single words are counted by 64 bits.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.labels import fold
from vaultline.llm.text import Words, mixed, slices, sums
from vaultline.session import checkpoint_root

HELD_OUT = (7, 2)
# Hashes of the marks before the first and after the last word of a text.
BEGIN, END = np.uint64(0x51ED270B7F3A9C25), np.uint64(0xC3A5C85C97CB3127)
LOW = np.uint64(0xFFFFFFFF)
# Text scored at once: looking words and pairs up takes some thirty times as much memory.
SCORED_BYTES = 2 << 20
WORD_COLUMNS = ["followed", "preceding", "after_once", "after_twice", "after_more"]


@dataclass(frozen=True)
class LanguageModel:
    """Where a model's files are, and its totals.

    ``pair_discounts`` and ``word_discounts`` are taken from counts of one, two
    and more; ``pairs`` is the number of different pairs; ``free_share`` is what the
    word discounts leave for words never seen.
    """

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    free_share: float


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and its end mark, and where each text begins."""
    words = Words(texts, lower=True)
    starts = words.starts + np.arange(len(words.starts))
    return np.insert(mixed(words.hashes()), words.starts[1:], END), starts


def _pairs(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token with the one before it, or with the begin mark: 32 hash bits of both."""
    before = np.roll(tokens, 1)
    before[starts[:-1]] = BEGIN
    return (before & ~LOW | tokens >> np.uint64(32)).view(np.int64)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path; Spark may write file:/a for file:///a."""
    scheme, colon, path = folder.partition(":")
    return fs.FileSystem.from_uri(f"file://{path}" if colon and scheme == "file" and path[1:2] != "/" else folder)


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array; a repeated task replaces the file by an equal one in a single step."""
    store, path = _store(folder)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        np.save(out, values)
    store.move(part, f"{path}/{name}.npy")


def _mapped(folder: str, name: str) -> np.ndarray:
    store, path = _store(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, store.open_input_stream(f"{path}/{name}.npy") as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")  # the mapping outlives the file's name


def _runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows with equal values in ``by``."""
    def parts() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            if batch.num_rows:
                keys = np.stack([batch.column(c).to_numpy() for c in by], axis=1)
                cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
                yield from ((tuple(keys[a].tolist()), batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]))

    for key, run in itertools.groupby(parts(), lambda part: part[0]):
        yield key, pa.Table.from_batches([batch for _, batch in run])


def discounts(once: int, twice: int, thrice: int, four: int) -> tuple[float, float, float]:
    """Chen and Goodman's discounts from the numbers of items seen one to four times, within 0 and the count."""
    y = once / (once + 2 * twice) if once else 0.0
    found = [k - (k + 1) * y * b / a if a else 0.5 for k, a, b in ((1, once, twice), (2, twice, thrice), (3, thrice, four))]
    return tuple(float(np.clip(d, 0.1, k)) for k, d in enumerate(found, 1))


def _one_task_each(rows: DataFrame, shards: int) -> DataFrame:
    """Give each shard a task of its own; hashing so few numbers would put several on one task and none on others."""
    return rows.repartitionById(shards, F.col("shard"))


def train_language_model(texts: DataFrame, text_column: str = "text", shards: int | None = None) -> LanguageModel:
    """Count the words and pairs of all rows of ``texts``; NULL counts as an empty text.

    ``shards`` defaults to the session's number of shuffle partitions; one task
    holds one shard at a time.
    """
    spark = texts.sparkSession
    folder = f"{checkpoint_root(spark)}/language-model-{uuid.uuid4().hex}"
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store, path = _store(folder)
    store.create_dir(path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, starts = tokens_of(batch.column("text"))
            for size, keys in ((1, tokens.view(np.int64)), (2, _pairs(tokens, starts))):
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), size), pa.int32()), pa.array(keys),
                                                  pa.array(n, pa.int64())], ["size", "key", "n"])

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, size), run in _runs(batches, ["shard", "size"]):
            keys, n = run.column("key").to_numpy(), run.column("n").to_numpy()
            name = "word" if size == 1 else "pair"
            once = n == 1
            _save(folder, f"{name}-once-{shard}", keys[once])
            _save(folder, f"{name}-more-{shard}", keys[~once])
            _save(folder, f"{name}-count-{shard}", n[~once].astype(np.uint32 if n.max() < 1 << 32 else np.uint64))
            whole = {"tokens": n.sum() if size == 1 else 0, "words": len(n) if size == 1 else 0}
            if size == 2:
                pairs = keys.view(np.uint64)
                first, at = np.unique(pairs >> np.uint64(32), return_inverse=True)
                last, preceding = np.unique(pairs & LOW, return_counts=True)
                after = [np.bincount(at, w) for w in (n, once, n == 2, n > 2)]
                yield _word_rows(first, followed=after[0], after_once=after[1], after_twice=after[2], after_more=after[3])
                yield _word_rows(last, preceding=preceding)
                whole |= {f"times_{k}": (n == k).sum() for k in range(1, 5)} | {"pairs": len(n)}
            yield _word_rows(None, **{c: [v] for c, v in zip(WORD_COLUMNS, _packed(whole, size))}, kind=size)

    counts = texts.select(F.col(text_column).cast("string").alias("text")).mapInArrow(
        counted, "size int, key long, n long").withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    summed = _one_task_each(counts, shards).groupBy("shard", "size", "key").agg(F.sum("n").alias("n"))
    schema = "kind int, word long, " + ", ".join(f"{c} long" for c in WORD_COLUMNS)
    partial = summed.sortWithinPartitions("shard", "size", "key").mapInArrow(stored, schema)
    about = partial.groupBy("kind", "word").agg(*(F.sum(c).alias(c) for c in WORD_COLUMNS))
    # Rows of kind 0 describe a word; the few others hold totals.
    about = about.withColumn("shard", F.when(F.col("kind") == 0, F.pmod("word", F.lit(shards))).otherwise(-1).cast("int"))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), run in _runs(batches, ["shard"]):
            if shard < 0:
                yield from run.select(["kind", "word", *WORD_COLUMNS]).to_batches()
                continue
            for c in ["word", *WORD_COLUMNS]:
                _save(folder, f"about-{c}-{shard}", run.column(c).to_numpy().astype(np.int64 if c in ("word", "followed") else np.uint32))
            # Words with one, two, three, four and more different predecessors.
            times = np.bincount(np.minimum(run.column("preceding").to_numpy(), 5), minlength=6)
            yield _word_rows(None, **{c: [v] for c, v in zip(WORD_COLUMNS, times[1:])}, kind=3)

    totals = _one_task_each(about, shards).sortWithinPartitions("shard", "word").mapInArrow(finished, schema)
    sums_of = {r["kind"]: [r[c] for c in WORD_COLUMNS] for r in totals.groupBy("kind").agg(
        *(F.sum(c).alias(c) for c in WORD_COLUMNS)).collect()}
    tokens, vocabulary, *_ = sums_of.get(1, [0] * 5)
    *pair_times, pairs = sums_of.get(2, [0] * 5)
    word_times = sums_of.get(3, [0] * 5)
    word_discounts = discounts(*word_times[:4])
    free = sum(d * t for d, t in zip(word_discounts, [*word_times[:2], sum(word_times[2:])]))
    return LanguageModel(folder, shards, tokens, vocabulary, pairs, discounts(*pair_times), word_discounts,
                         free / pairs if pairs else 1.0)


def _packed(whole: dict[str, int], size: int) -> list[int]:
    """Totals in the order of ``WORD_COLUMNS``: tokens and words, or pairs seen one to four times and all pairs."""
    return [whole["tokens"], whole["words"], 0, 0, 0] if size == 1 else [
        *(whole[f"times_{k}"] for k in range(1, 5)), whole["pairs"]]


def _word_rows(words: np.ndarray | None, kind: int = 0, **columns: np.ndarray) -> pa.RecordBatch:
    n = 1 if words is None else len(words)
    own = pa.nulls(1, pa.int64()) if words is None else pa.array(words.astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, kind), pa.int32()), own,
         *(pa.array(np.asarray(columns.get(c, np.zeros(n))).astype(np.int64)) for c in WORD_COLUMNS)],
        ["kind", "word", *WORD_COLUMNS])


class _Reader:
    """Looks up sorted arrays of distinct keys in the files of a model."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.files = model, {}

    def file(self, name: str) -> np.ndarray | None:
        if name not in self.files:
            try:
                self.files[name] = _mapped(self.model.folder, name)
            except FileNotFoundError:  # no key fell into this shard
                self.files[name] = None
        return self.files[name]

    def _found(self, keys: np.ndarray, name: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(shard, positions in ``keys``, positions in the shard's file ``name``) of the keys that the files hold."""
        shard = (keys % self.model.shards).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.model.shards + 1))
        for k in range(self.model.shards):
            mine, held = order[cuts[k] : cuts[k + 1]], self.file(f"{name}-{k}") if cuts[k] < cuts[k + 1] else None
            if held is not None and len(held):
                at = np.minimum(np.searchsorted(held, keys[mine]), len(held) - 1)
                hit = held[at] == keys[mine]
                yield k, mine[hit], at[hit]

    def counts(self, keys: np.ndarray, kind: str) -> np.ndarray:
        found = np.zeros(len(keys))
        for _, mine, _ in self._found(keys, f"{kind}-once"):
            found[mine] = 1
        for k, mine, at in self._found(keys, f"{kind}-more"):
            found[mine] = self.file(f"{kind}-count-{k}")[at]
        return found

    def about(self, words: np.ndarray) -> dict[str, np.ndarray]:
        found = {c: np.zeros(len(words)) for c in WORD_COLUMNS}
        for k, mine, at in self._found(words, "about-word"):
            for c in WORD_COLUMNS:
                found[c][mine] = self.file(f"about-{c}-{k}")[at]
        return found


def _discounted(n: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(n - np.array([0.0, *by])[np.minimum(n, 3).astype(np.int64)], 0.0)


def score_texts(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every whole text: doc_id, n_tokens, n_known, base_score, score and perplexity.

    Tokens are the words and one end mark, so a NULL or empty text has one.
    ``n_known`` counts tokens seen in training.  ``base_score`` is the log10
    probability under single-word counts with one added to each; ``score`` is that
    of the pair model, and ``perplexity`` follows from it.  Repeated rows are
    scored alike; an empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        anything = model.free_share / (model.vocabulary + 1)
        for batch in slices(batches, limit=SCORED_BYTES):
            tokens, starts = tokens_of(batch.column("text"))
            words, at = np.unique(tokens, return_inverse=True)
            count = reader.counts(words.view(np.int64), "word")
            base = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))

            pairs, pair_at = np.unique(_pairs(tokens, starts), return_inverse=True)
            both = pairs.view(np.uint64)
            short, last_at = np.unique(np.concatenate([both & LOW, both >> np.uint64(32)]), return_inverse=True)
            about = reader.about(short.view(np.int64))
            word, before = last_at[: len(pairs)], last_at[len(pairs) :]
            kept = _discounted(about["preceding"], model.word_discounts) / max(model.pairs, 1)
            lower = kept[word] + anything
            followed = np.maximum(about["followed"], 1.0)
            taken = sum(about[c] * d for c, d in zip(WORD_COLUMNS[2:], model.pair_discounts)) / followed
            taken[about["followed"] == 0] = 1.0
            chance = _discounted(reader.counts(pairs, "pair"), model.pair_discounts) / followed[before] + taken[
                before] * lower
            total, n = sums(np.log10(chance)[pair_at], starts), np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(sums((count > 0).astype(np.int64)[at], starts)),
                 pa.array(sums(base[at], starts)), pa.array(total), pa.array(10 ** np.minimum(-total / n, 300.0))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, "
                                    "perplexity double")


def document_scores(spark, data_dir: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out: Column = F.coalesce(fold(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1], F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
