"""Quality rules for documents: fixed limits, then gradient-boosted trees over statistics of the text.

The trees are trained on labelled documents and kept as flat numpy arrays, so a
batch of documents walks down all trees with a few array operations.  For
chosen statistics the verdict is monotonic: more symbols, repeated lines or
repeated words never make a document look better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.labels import labelled_sample
from vaultline.llm.text import Words, mixed, slices, sums, windows

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TRAINING_ROWS = 50_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Inputs of the trees; -1: the chance of being good may not rise with it, 0: free.
FEATURES = {"log_words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
            "capital_share": -1, "digit_share": 0, "mark_share": 0, "distinct_share": 0, "top_word_share": -1,
            "words_per_line": 0}


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and where each text starts in them."""
    binary = texts.cast(pa.large_binary())
    starts = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(members)] = 1
    return table


IS_SYMBOL, IS_CAPITAL, IS_DIGIT = _table(SYMBOLS), _table(bytes(range(65, 91))), _table(bytes(range(48, 58)))
IS_MARK = _table(b".,;:!?")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` and the ratios named in ``FEATURES`` for each whole text."""
    texts = texts.cast(pa.string()).fill_null("")
    words = Words(texts)
    n, owner, starts = words.counts, words.owners(), words.starts
    per_word = np.maximum(n, 1)
    chars = sums(pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes], starts)

    # Words in runs of WINDOW words that the text holds twice or more.
    run, first = windows(words.hashes(), starts, WINDOW)
    again = pd.Series(run ^ mixed(owner[first].astype(np.uint64))).duplicated(keep=False).to_numpy()
    edge = np.zeros(len(owner) + WINDOW + 1, np.int64)
    np.add.at(edge, first[again], 1)
    np.add.at(edge, first[again] + WINDOW, -1)
    repeated = sums((np.cumsum(edge)[: len(owner)] > 0).astype(np.int64), starts)

    lines = pc.split_pattern(texts, "\n")
    line_owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    coded = lines.flatten().dictionary_encode()
    filled = pc.greater(pc.binary_length(pc.ascii_trim(coded.dictionary, SPACES)), 0).to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    line_owner, codes = line_owner[filled[codes]], codes[filled[codes]]
    n_lines = np.bincount(line_owner, minlength=len(texts))
    repeats = pd.Series(line_owner * (len(filled) + 1) + codes).duplicated().to_numpy()
    dup_lines = np.bincount(line_owner[repeats], minlength=len(texts))

    data, at = _bytes(texts)
    symbols, capitals, digits, marks = (sums(t[data], at) for t in (IS_SYMBOL, IS_CAPITAL, IS_DIGIT, IS_MARK))
    pairs = np.sort(owner * (len(words.vocabulary) + 1) + words.codes)
    begins = np.flatnonzero(np.diff(pairs, prepend=-1))
    word_owner = pairs[begins] // (len(words.vocabulary) + 1)
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, word_owner, np.diff(begins, append=len(pairs)))
    per_char = np.maximum(chars, 1)
    return {
        "n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeated,
        "log_words": np.log1p(n), "mean_word_chars": chars / per_word, "symbols_per_word": symbols / per_word,
        "dup_line_share": dup_lines / np.maximum(n_lines, 1), "repeat_share": repeated / per_word,
        "capital_share": capitals / per_char, "digit_share": digits / per_char, "mark_share": marks / per_word,
        "distinct_share": np.bincount(word_owner, minlength=len(texts)) / per_word, "top_word_share": top / per_word,
        "words_per_line": n / np.maximum(n_lines, 1),
    }


@dataclass(frozen=True)
class Trees:
    """Binary trees of equal depth as flat arrays: node k of a tree has the children 2k + 1 and 2k + 2.

    ``feature`` and ``cut`` have a row per tree with its inner nodes; a value
    above the cut goes right.  ``leaf`` has a row per tree with its leaves.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of a good document for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner] if node.size else 0.0
        return 1.0 / (1.0 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: list[int], n_trees: int = 60, depth: int = 3, bins: int = 48,
              rate: float = 0.2, ridge: float = 2.0, least: float = 2.0) -> Trees:
    """Boost trees on the log-loss, splitting on histograms of ``bins`` quantile bins.

    A feature with sign -1 (or 1) only gets splits whose right side has a
    lower (higher) value, and each side's later values stay on its side of the
    middle, so the sum of all trees never rises (falls) with that feature.
    ``least`` is the smallest sum of second derivatives on a side.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    inner, leaves = 2**depth - 1, 2**depth
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, made = np.full(len(x), base), []
    for _ in range(n_trees):
        p = 1.0 / (1.0 + np.exp(-total))
        g, h = y - p, np.maximum(p * (1 - p), 1e-6)
        feature, cut, leaf = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(leaves)
        limits = {0: (-np.inf, np.inf)}
        node = np.zeros(len(x), np.int64)
        for k in range(inner):
            low, high = limits[k]
            here = np.flatnonzero(node == k)
            best, split = 1e-9, None
            for f, sign in enumerate(signs):
                b = binned[here, f]
                gl = np.cumsum(np.bincount(b, g[here], len(edges[f]) + 1))
                hl = np.cumsum(np.bincount(b, h[here], len(edges[f]) + 1))
                left = np.clip(gl / (hl + ridge), low, high)[:-1]
                right = np.clip((gl[-1] - gl) / (hl[-1] - hl + ridge), low, high)[:-1]
                gain = lambda gs, hs, v: gs * v - 0.5 * (hs + ridge) * v * v
                own = np.clip(gl[-1] / (hl[-1] + ridge), low, high)
                won = gain(gl[:-1], hl[:-1], left) + gain(gl[-1] - gl[:-1], hl[-1] - hl[:-1], right) - gain(
                    gl[-1], hl[-1], own)
                allowed = (hl[:-1] >= least) & (hl[-1] - hl[:-1] >= least) & (sign * (right - left) >= 0)
                won = np.where(allowed, won, -1.0)
                if len(won) and won.max() > best:
                    at = int(won.argmax())
                    best, split = won[at], (f, at, (left[at] + right[at]) / 2)
            limits[2 * k + 1] = limits[2 * k + 2] = (low, high)
            if split:
                f, at, middle = split
                feature[k], cut[k] = f, edges[f][at]
                if signs[f]:
                    lower, upper = (low, middle), (middle, high)
                    limits[2 * k + 1], limits[2 * k + 2] = (lower, upper) if signs[f] > 0 else (upper, lower)
            node[here] = 2 * k + 1 + (x[here, feature[k]] > cut[k])
        gs, hs = (np.bincount(node - inner, v, leaves) for v in (g, h))
        for j in range(leaves):
            leaf[j] = rate * np.clip(gs[j] / (hs[j] + ridge), *limits[inner + j])
        total += leaf[node - inner]
        made.append((feature, cut, leaf))
    return Trees(*(np.array(part) for part in zip(*made)), base)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Fit the trees on about ``rows`` documents with a ``quality`` label; None if there are none.

    Only the sample's statistics, a few numbers per document, leave the workers.
    """
    names = list(FEATURES)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              *(pa.array(found[c], pa.float64()) for c in names)],
                                             ["doc_id", "label", *names])

    sample = labelled_sample(docs, labels, "quality", rows)
    kind = sample.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(measured, f"doc_id {kind}, label int, " + ", ".join(f"{c} double" for c in names)).toPandas()
    if found.empty:
        return None
    found = found.sort_values(["doc_id", *names])  # arrival order differs between runs
    return fit_trees(found[names].to_numpy(), found["label"].to_numpy(float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: Trees | None, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """Count and judge every whole text: doc_id, the counts in ``COUNTS``, base_failed, kept and score.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, or with more
    than ``MAX_REPEAT_PERCENT`` percent of their words in repeated runs; those
    are not kept.  Others are kept if the trees' score reaches ``threshold``
    (without trees: all).  A NULL text has no words.  Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_statistics(batch.column("text"))
            failed = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
            score = np.ones(len(failed)) if shared.value is None else shared.value.score(
                np.stack([found[c] for c in FEATURES], axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in COUNTS), pa.array(failed),
                 pa.array(~failed & (score >= threshold)), pa.array(score)],
                ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(judge, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
                             + ", base_failed boolean, kept boolean, score double")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Judge all documents with trees trained on the quality labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
