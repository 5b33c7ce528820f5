"""Toxicity scores: logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are the single words, neighbouring word pairs and pairs with one word
skipped that occur in a text, hashed to a fixed number of buckets; a feature
counts once per text however often it occurs.  FTRL-proximal keeps a learning
rate per bucket and its L1 term leaves most weights at exactly zero, so the
model is a short list that is cheap to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.labels import fold, labelled_sample
from vaultline.llm.text import Words, mixed, slices, string_hashes

BUCKET_BITS = 22
STEM_LETTERS = 5
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
HELD_OUT = (4, 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the buckets that have one, in ascending order of bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every word, its stem, neighbouring pair and pair with a gap, repeats included.

    A stem is a word's first letters, which its inflected and compound forms share.
    """
    words = Words(texts, lower=True)
    h, owner = words.hashes(), words.owners()
    shift = np.uint64(64 - BUCKET_BITS)
    stem = string_hashes(pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LETTERS))[words.codes]
    rows, buckets = [owner, owner], [(mixed(x) >> shift).astype(np.int32) for x in (h, stem ^ np.uint64(0xA5A5A5A5))]
    for gap, seed in ((1, 0x9E3779B97F4A7C15), (2, 0xD1B54A32D192ED03)):
        pair = mixed(h[:-gap] * np.uint64(seed) + h[gap:]) >> shift
        together = owner[:-gap] == owner[gap:]
        rows.append(owner[:-gap][together])
        buckets.append(pair[together].astype(np.int32))
    return np.concatenate(rows), np.concatenate(buckets)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 6.0, l2: float = 1.0) -> ToxicityModel:
    """FTRL-proximal over examples given as arrays of distinct buckets; the last bucket is the intercept."""
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(7)
    l1_of = np.full(size, l1)
    l1_of[-1] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1_of[at], 0.0)
        return -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], size - 1)
            w = weights(at)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35.0, 35.0))) - labels[i]
            before = n[at]
            n[at] = before + g * g
            z[at] += g - (np.sqrt(n[at]) - np.sqrt(before)) / alpha * w
    w = weights(slice(None))
    used = np.flatnonzero(w[:-1])
    return ToxicityModel(used, w[used], float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                   held_out: tuple[int, int] | None = HELD_OUT) -> ToxicityModel:
    """Learn from about ``rows`` documents with a ``toxic`` label, outside the held-out fold.

    Texts are turned into buckets by many tasks; one task then learns from the
    sample, whose size ``rows`` bounds.  Without labelled rows the model has no weights and takes no text for toxic.
    """
    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, bucket = features(batch.column("text"))
            pairs = np.unique(row.astype(np.int64) << BUCKET_BITS | bucket)
            row, bucket = pairs >> BUCKET_BITS, (pairs & ((1 << BUCKET_BITS) - 1)).astype(np.int32)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              pa.ListArray.from_arrays(ends, bucket)], ["doc_id", "label", "buckets"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by("doc_id")  # arrival order differs between runs
            lists = table.column("buckets").combine_chunks()
            model = fit_ftrl(np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]),
                             table.column("label").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([*model.buckets, -1], pa.int32()),
                                              pa.array([*model.weights, model.intercept])], ["bucket", "weight"])

    sample = labelled_sample(docs, labels, "toxic", rows, held_out)
    kind = sample.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(bucketed, f"doc_id {kind}, label int, buckets array<int>").repartition(1).mapInArrow(
        learn, "bucket int, weight double").toPandas().sort_values("bucket")
    if found.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -35.0)
    inner = found[found.bucket >= 0]
    return ToxicityModel(inner.bucket.to_numpy(), inner.weight.to_numpy(), float(found.weight[found.bucket < 0].sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) for every row: the chance that its whole text is toxic, and 1 from ``threshold`` on.

    A NULL or empty text has no features and gets the intercept's score.
    Repeated rows are scored alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        weight = np.zeros(1 << BUCKET_BITS, np.float32)
        weight[known.buckets] = known.weights
        for batch in slices(batches):
            row, bucket = features(batch.column("text"))
            hit = np.flatnonzero(weight[bucket])
            pairs = np.unique(row[hit].astype(np.int64) << BUCKET_BITS | bucket[hit])
            total = np.bincount(pairs >> BUCKET_BITS, weight[pairs & ((1 << BUCKET_BITS) - 1)], batch.num_rows)
            chance = 1.0 / (1.0 + np.exp(-np.clip(total + known.intercept, -35.0, 35.0)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance),
                                              pa.array(chance >= threshold).cast(pa.int32())],
                                             ["doc_id", "score", "predicted"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Score all documents with a model learnt outside the held-out fold, and mark that fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    held_out = fold(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1]
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
