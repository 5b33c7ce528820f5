"""Ranked search, against scores computed for every pair of item and document."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from vaultline.llm import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, item_id string, rank string, score string"


def _terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    """The same ranking by scoring all pairs."""
    counts = [(doc_id, collections.Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    wanted = collections.defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(_terms(text))
    out = []
    for item_id, words in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in words}
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t])
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank + 1, None if none else doc_id, -score)
                for rank, (score, none, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def _found(spark, docs, items, k, **options):
    got = search.rank_documents(spark.createDataFrame([(*d, "x", None, "x") for d in docs], SCHEMA),
                                spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string"),
                                k, **options)
    return sorted((tuple(r) for r in got.collect()), key=str)


@pytest.mark.parametrize("cells, options", [(search.MATRIX_CELLS, {}), (2000, {"items_at_once": 13})])
def test_ranks_equal_those_of_all_pairs(spark, monkeypatch, cells, options):
    monkeypatch.setattr(search, "MATRIX_CELLS", cells)
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["Été", "ÉTÉ", "ABC", "abc", "x_y", "中文", "a\x7fb"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(900)]
    # Copies and equal scores, rows without an id or a text, a text without terms and a long one.
    docs += [(i + 1000, docs[i][1]) for i in range(60)] + docs[:5]
    docs += [(None, docs[7][1]), (2000, None), (2001, ""), (2002, "... !"), (2003, text(30_000))]
    items = [(i, text(rng.randrange(1, 25))) for i in range(40)] + [(40, None), (41, "?"), (42, "notfound"), (1, text(3)), (None, "abc")]
    assert _found(spark, docs, items, 7, **options) == _ranked(docs, items, 7)


def test_large_weights_stay_exact():
    import numpy as np

    # Whole numbers are used where a sum could pass what floating point holds exactly.
    weights = np.array([2**40, 1], np.int64)
    best = search.Best(1, 2)
    tree = search.ItemNode([0], [np.array([0, 1])], weights)
    search.DocumentTree(np.array([[999_999, 1], [999_999, 2]], np.int64), np.array([5, 6])).search(tree, best)
    assert best.ids[0].tolist() == [6, 5] and best.scores[0].tolist() == [999_999 * 2**40 + 2, 999_999 * 2**40 + 1]


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a")], 5) == _found(spark, [(1, "a")], [], 5) == []
