"""Rank documents for many search items at once, exactly, with a dual-tree search.

A term that an item and a document share counts with the term's weight, which falls
with the number of documents that hold it, times its impact in the document, which
grows with its occurrences and falls with the document's length.

Items and documents are both put in trees whose nodes hold, for each term, the
largest weight or impact below them.  The product of two nodes is a bound on the
score of all their pairs.  Where it lies below the weakest of the scores that the
node's items have found so far, the whole batch of pairs is passed over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.text import Words, slices, utf8

# ASCII letters, in lower case, and digits belong to terms, as does all that is not ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ITEMS_AT_ONCE = 2000  # one scan of the documents serves so many items; their terms are held by each task
ITEM_LEAF, DOCUMENT_LEAF, CHILDREN = 8, 16, 4
MATRIX_CELLS = 4 << 20  # documents times terms that a task holds at once
NO_ID = np.iinfo(np.int64).max


def terms(texts: pa.Array) -> Words:
    """The terms of a column of texts: the longest runs of letters, digits and characters that are not ASCII."""
    data, starts = utf8(texts)
    return Words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(starts.astype(np.int32)),
                                             pa.py_buffer(data.translate(TERM_BYTES))))


def known_terms(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """The place of each word in ``vocabulary``, -1 for others."""
    return pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)[words.codes]


class ItemNode:
    """Some items, the terms that any of them has, and each term's largest weight among them."""

    def __init__(self, items: list[int], item_terms: list[np.ndarray], weights: np.ndarray) -> None:
        self.items = np.array(items)
        self.terms = np.unique(np.concatenate([item_terms[i] for i in items]))
        self.weights, self.children = weights[self.terms], []
        if len(items) > ITEM_LEAF:
            half = len(items) // 2
            self.children = [ItemNode(part, item_terms, weights) for part in (items[:half], items[half:])]
        else:
            has = np.array([np.isin(self.terms, item_terms[i]) for i in items])
            self.matrix = (has * self.weights).T


class Best:
    """The k best documents of each item so far; of equal scores those with the smallest ids."""

    def __init__(self, items: int, k: int) -> None:
        self.k, self.weakest = k, np.ones(items)  # a score of 0 is no match
        self.scores = [np.zeros(0, np.int64)] * items
        self.ids = [np.zeros(0, np.int64)] * items

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[item], scores.astype(np.int64)])
        ids = np.concatenate([self.ids[item], ids])
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores[item], self.ids[item] = scores[first], ids[first]
        if len(first) == self.k:
            self.weakest[item] = scores[first[-1]]


class DocumentTree:
    """Documents as rows of term impacts, and above them levels of nodes with the largest impacts below them."""

    def __init__(self, impacts: np.ndarray, ids: np.ndarray) -> None:
        # Documents with the same leading term, often of one language, are put together.
        order = np.argsort(impacts.argmax(axis=1), kind="stable")
        self.ids, self.levels, self.width = ids[order], [impacts[order]], [1]
        while len(self.levels) == 1 or len(self.levels[-1]) > CHILDREN:
            width = DOCUMENT_LEAF if len(self.levels) == 1 else CHILDREN
            self.levels.append(np.maximum.reduceat(self.levels[-1], range(0, len(self.levels[-1]), width)))
            self.width.append(width)

    def below(self, nodes: np.ndarray, level: int) -> np.ndarray:
        found = (nodes[:, None] * self.width[level] + np.arange(self.width[level])).ravel()
        return found[found < len(self.levels[level - 1])]

    def search(self, items: ItemNode, best: Best, level: int = -1, nodes: np.ndarray | None = None) -> None:
        """Bring ``best`` up to date for all items of a node."""
        if nodes is None:
            level = len(self.levels) - 1
            nodes = np.arange(len(self.levels[level]))
        bounds = self.levels[level][np.ix_(nodes, items.terms)] @ items.weights
        nodes = nodes[bounds >= best.weakest[items.items].min()]
        if not len(nodes):
            return
        if level > 1 or not items.children:
            nodes, level = self.below(nodes, level), level - 1
        if level:
            for part in items.children or [items]:
                self.search(part, best, level, nodes)
            return
        scores = self.levels[0][np.ix_(nodes, items.terms)] @ items.matrix
        for k, item in enumerate(items.items):
            good = scores[:, k] >= best.weakest[item]
            if good.any():
                best.add(item, scores[good, k], self.ids[nodes[good]])


def corpus_counts(docs: DataFrame, vocabulary: pa.Array) -> tuple[int, int, np.ndarray]:
    """How many documents have a term, how many terms all have, and how many documents hold each of ``vocabulary``."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in slices(batches):
            words = terms(batch.column("text"))
            known = known_terms(words, vocabulary)
            held = np.unique((words.owners() * size + known)[known >= 0])
            total[:size] += np.bincount(held % size if size else held, minlength=size)
            total[size:] += (words.counts > 0).sum(), len(words.codes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(total)], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(size + 2, np.int64)  # no rows come from a table without partitions
    for r in rows:
        total[r["term"]] = r["n"]
    return int(total[size]), int(total[size + 1]), total[:size]


def _rank_for(docs: DataFrame, items: list[tuple[int | None, str | None]], k: int) -> DataFrame | None:
    """(item_id, doc_id, score) with the k best documents of each task, for items that fit in memory."""
    words = terms(pa.array([text for _, text in items], pa.string()))
    vocabulary, size = words.vocabulary.cast(pa.string()), len(words.vocabulary)
    of_item: dict = {}
    for (item_id, _), first, end in zip(items, words.starts, words.starts[1:]):
        of_item.setdefault(item_id, []).append(words.codes[first:end])
    found = [(item_id, codes) for item_id, parts in of_item.items() if len(codes := np.unique(np.concatenate(parts)))]
    if not found:
        return None
    with_terms, all_terms, holding = corpus_counts(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    # Impacts are below a million.  Floating-point products are exact as long as no sum can pass 2**53.
    number = np.float64 if int(weights.sum()) * 1_000_000 < 2**53 else np.int64
    # Items with the same most frequent term, often of one language, are put together.
    found.sort(key=lambda item: int(item[1][np.argmin(weights[item[1]])]))
    item_ids = pa.array([item_id for item_id, _ in found], pa.int64())
    tree = ItemNode(list(range(len(found))), [codes for _, codes in found], weights.astype(number))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(found), k)
        for batch in slices(batches):
            words = terms(batch.column("text"))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            known = known_terms(words, vocabulary)
            pair, times = np.unique((words.owners() * size + known)[known >= 0], return_counts=True)
            owner, term = np.divmod(pair, size)
            length = 50 + 50 * words.counts * with_terms // max(all_terms, 1)
            impact = 1_000_000_000 * times // (1000 * times + 20 * length[owner])
            rows, owner = np.unique(owner, return_inverse=True)
            step = max(DOCUMENT_LEAF, MATRIX_CELLS // size)
            for first in range(0, len(rows), step):
                a, b = np.searchsorted(owner, (first, first + step))
                impacts = np.zeros((min(step, len(rows) - first), size), number)
                impacts[owner[a:b] - first, term[a:b]] = impact[a:b]
                DocumentTree(impacts, ids[rows[first : first + step]]).search(tree, best)
        item = np.repeat(np.arange(len(found)), [len(x) for x in best.ids])
        doc_id = np.concatenate(best.ids)
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(item)), pa.array(doc_id, mask=doc_id == NO_ID),
                                          pa.array(np.concatenate(best.scores))], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The k best documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  All documents are searched.  Equal scores are in order of doc_id, those
    without an id last; repeated rows each have a rank.  Items that share an id are one item
    with the terms of all.  NULL and empty texts have no terms and never match; items
    without a match have no rows.  Items are dealt with in blocks of about
    ``items_at_once``, each with two scans of the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = -(-items.count() // items_at_once)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _rank_for(docs, [tuple(r) for r in rows], k)
        found = found.unionByName(part) if part is not None else found
    # Each task hands in k documents an item.  They are ranked in parts first, so that no task gets all of an item.
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id", "score"), F.lit(64)))
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The 50 documents that are most like each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
