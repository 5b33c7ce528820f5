"""Corpus operators against slow, plain versions of what they compute.  All texts, urls and rules are made up."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm import language_model, mixing, packing, quality, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_pieces_go_where_the_sum_of_squares_is_smallest():
    capacity, rng = 24, np.random.default_rng(3)
    lengths = rng.integers(1, capacity + 1, 600)
    sequence, offset = packing.place(lengths, capacity)
    gaps: dict[int, int] = {}  # of every sequence begun so far

    def squares(after: dict[int, int]) -> int:
        return sum(n * n for gap, n in collections.Counter(after.values()).items() if gap)

    for size, at, begin in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        choices = {}
        for k, gap in [*gaps.items(), (len(gaps), capacity)]:
            if gap >= size and gap not in choices:
                choices[gap] = squares({**gaps, k: gap - size})
        best = min(choices.values())
        assert capacity - begin == min(gap for gap, total in choices.items() if total == best)
        assert gaps.get(at, capacity) == capacity - begin
        gaps[at] = capacity - begin - size


def _counts(text: str) -> tuple[int, ...]:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_plain_ones(spark):
    rng = np.random.default_rng(4)
    parts = ["a", "bb", "ß", "中文", "😀", "#", "[x]", "<|>", " ", "\t", "\n", "\n", "\x0b", " ", " the same five words again ", "\r\n"]
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 200, 150)] + ["", " \n ", "one", None, "same line\n" * 3]
    texts += texts[:3]
    rows = quality.judge_quality(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, score int"),
                                 None).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[c] for c in names) for r in rows} == {i: _counts(t or "") for i, t in enumerate(texts)}
    for r in rows:
        assert r["kept"] != r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])


def test_urls_are_judged_like_by_trying_every_rule(spark):
    rng = np.random.default_rng(6)
    labels, folders = ["a", "b", "com", "net", "x-y"], ["", "a", "b", "ab", "c.html"]
    pick = lambda words, low, high: [str(w) for w in rng.choice(words, rng.integers(low, high))]
    rules = sorted({("block" if k % 3 else "allow", ".".join(pick(labels, 1, 4)), "/" + "/".join(pick(folders, 0, 3))) for k in range(60)})
    rules = list({(host, path): (action, host, path) for action, host, path in rules}.values())
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{'.'.join(pick(labels, 1, 6))}".replace("a", rng.choice(["a", "A"]))
            + rng.choice(["", "/"]) + "/".join(pick(folders, 0, 5)) + rng.choice(["", "?a=/b", "#://x", "/"]) for _ in range(500)]
    urls += [None, "", "a.com/b", "://", "http://", "http:///a", *urls[:5]]

    def judged(url: str | None) -> tuple:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h + p), h, p, action) for action, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *((max(fits)[1] + max(fits)[2], max(fits)[3]) if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id int, url string, host string, key string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(
        pages, url_filter.rule_table(spark, rules)).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert len({g[2] for g in got.values()}) > 10


def test_targets_equal_those_of_repeated_sharing(spark):
    sizes = {"a": 10, "b": 5000, "c": 700, "d": 90, "é": 1, None: 3000, "z": 0}
    got = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    order = sorted((s for s in sizes if s is not None), key=lambda s: [*map(ord, s)]) + [None]
    weight, target, left = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-6:  # share what is left among the sources below their limit
        below = [s for s in sizes if target[s] < 3 * sizes[s] - 1e-9]
        shares = {s: left * weight[s] / sum(weight[x] for x in below) for s in below}
        for s in below:
            given = min(shares[s], 3 * sizes[s] - target[s])
            target[s] += given
            left -= given
    assert got == pytest.approx(target)


def test_toxicity_scores_odd_rows(spark):
    rows = [(i, f"word{i % 7} and word{i % 5}" + (" vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    train = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(train.drop("toxic"), train.drop("text"))
    odd = spark.createDataFrame([(None, None, 1), (1, "", 1), (1, " \n", 0), (2, "vile vile", 0), (2, "vile vile", 1)],
                                "doc_id long, text string, score int")
    got = [(r["doc_id"], round(r["score"], 9), r["predicted"]) for r in toxicity.score_toxicity(odd, model).collect()]
    assert len(got) == 5 and all(0 <= score <= 1 for _, score, _ in got)
    assert len({score for i, score, _ in got if i != 2}) == 1 and {p for i, _, p in got if i == 2} == {1}
    assert toxicity.score_toxicity(odd.where("false"), model).count() == 0


def test_base_scores_of_odd_texts_equal_plain_ones(spark):
    texts = ["a b a", "A c", None, "", "b"]
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = collections.Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    new = ["a x", None, "", "B b", "B b"]
    asked = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(new)], "doc_id long, text string, score double")
    for model_counts, docs in ((counts, train), (collections.Counter(), train.where("false"))):
        n, v = sum(model_counts.values()), len(model_counts)
        got = {r["doc_id"]: r for r in language_model.score_texts(asked, language_model.train_language_model(docs)).collect()}
        for i, t in enumerate(new):
            own = [*(t or "").lower().split(), None]
            assert got[i]["base_score"] == pytest.approx(sum(math.log10((model_counts[w] + 1) / (n + v + 1)) for w in own))
            assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(own), sum(model_counts[w] > 0 for w in own))
            assert math.isfinite(got[i]["score"]) and got[i]["score"] <= 0


def test_each_shard_of_the_language_model_has_its_own_task(spark):
    from vaultline.llm.language_model import _one_task_each

    rows = spark.range(3000).select((F.col("id") % 16).cast("int").alias("shard"))
    tasks = _one_task_each(rows, 16).select("shard", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r["task"] for r in tasks}) == 16
