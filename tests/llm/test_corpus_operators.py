"""Corpus operators on small rows made up for the tests, against plain versions of what they compute."""

from __future__ import annotations

import collections
import json
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vaultline.llm import fingerprints, language_model, licenses, mixing, near_duplicates, packing, quality, toxicity
from vaultline.llm import notices, token_counts, tokens, url_filter

SCHEMA = "doc_id long, text string, source string, piece string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, NULL, empty and blank texts, a long text and a column whose name the operators use."""
    base = _text(1, 120)
    rows = [(1, base, "a", "x"), (2, base, "a", "x"), (3, base + " end", "b", None), (4, None, None, "x"), (5, "", "a", "x"),
            (6, " \n\t ", "b", "x"), (7, _text(2, 9000), "c", "x"), (8, "Two words", "c", "x"), (9, _text(3, 200), "a", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_packed_ids_are_those_of_the_tokenizer(docs, texts):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    want = {}
    for i, t in texts.items():
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 64):
            want[i, k // 64] = (k, len(ids[k : k + 64]), zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes()))
    rows = packing.pack_documents(docs, capacity=64).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    used = collections.Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 64


def test_word_encoder_agrees_on_odd_words():
    encoder = tokens.WordEncoder(tokens.read_tokenizer(None), remembered=3)
    odd = ["ΑΣ ΟΔΟΣ", "it's <|endoftext|>x", "\x00\x7f\x85", "ﬁ 中文 ½ 😀", "A\u0301 é", "x" * 3000]
    for t in odd:
        ids, _ = encoder.encode(tokens.Words(pa.array([t])))
        assert ids.tolist() == encoder.tokenizer.encode(t, add_special_tokens=False).ids


def test_sets_are_compared_without_keeping_the_texts(docs):
    source = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    links = near_duplicates._verified_links(source, near_duplicates._described(source, 3), 3, 90)
    plan = links._jdf.queryExecution().analyzed().toString()
    assert "set_key" in plan and "text#" not in plan


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs, 3, 90).collect()}
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := t.lower().split()) else set()
            for i, t in texts.items()}
    root = {i: min(j for j in sets if i == j or sets[i] and 10 * len(sets[i] & sets[j]) >= 9 * len(sets[i] | sets[j]))
            for i in sets}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_one_row_of_each_group_stays(spark):
    # Made-up deliveries: a repeated row, one id for two texts, and copies without an id.
    a, b, c = _text(11, 60), _text(12, 60), _text(13, 60)
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (3, c), (None, b), (None, _text(14, 60)), (None, _text(14, 60)), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (3, b), (3, c), (None, _text(14, 60)), (4, None)], key=str)


def test_similar_sets_of_very_different_size_are_linked(spark):
    # Of eight and thirteen shingles, eight are shared: 8 / 13 is more than 60 percent.
    words = _text(21, 400).split()
    rows = [(i, " ".join(f"{w}{i}" for w in words[:n])) for i, n in enumerate((9, 30, 200))]
    rows += [(10 + i, t + " " + " ".join(f"{w}more" for w in words[: int(0.6 * len(t.split()))])) for i, t in rows]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), 2, 60).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 10: 0, 11: 1, 12: 2}


def test_near_copies_among_shared_and_missing_ids_are_linked(spark):
    a, b = _text(31, 80), _text(32, 80)
    rows = [(1, b), (1, a), (2, a + " end"), (None, b + " end"), (None, b + " end"), (None, _text(33, 80))]
    got = collections.Counter((r["doc_id"], r["component_id"]) for r in near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {(1, 1): 2, (2, 1): 1, (None, 1): 2, (None, None): 1}


def test_filter_stages_judge_rows_and_not_ids(spark, tmp_path):
    # Texts, ids and labels are made up: every fourth text holds the toxic word and is badly written.
    rows = [(i, _text(i, 60) + (" vile" if i % 4 == 0 else ""), "a") for i in range(400)]
    labels = [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean, vile = _text(900, 60), _text(901, 60) + " vile"
    odd = [(None, clean, "b"), (None, vile, "b"), (1000, clean, "b"), (1000, vile, "b"), (1001, None, None), (1000, clean, "b")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string")
    kept = [tuple(r) for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).where("doc_id is null or doc_id >= 1000").collect()]
    assert sorted(kept, key=str) == sorted([odd[0], odd[2], odd[4], odd[5]], key=str)
    short = [(None, "Too short", "b"), (None, clean, "b"), (1000, "Too short", "b"), (1000, clean, "b"), (1001, None, None)]
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/none/labels.parquet")
    short = spark.createDataFrame(short, docs.schema)
    kept = [tuple(r) for r in corpus_pipeline.drop_poor(spark, short, f"{tmp_path}/none").collect()]
    assert sorted(kept, key=str) == sorted([(None, clean, "b"), (1000, clean, "b")], key=str)
    # One source of known size: every row of the two that share an id is taken once.
    mixed = [tuple(r) for r in corpus_pipeline.mix(spark, short.where("text = '" + clean + "'").unionByName(
        spark.createDataFrame([(1000, vile, "b")], docs.schema)), "").collect()]
    assert sorted(mixed, key=str) == sorted([(None, clean, "b"), (1000, clean, "b"), (1000, vile, "b")], key=str)
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_a_notice_of_ones_own_is_found(spark):
    wording = "You may use this recipe as long as you name the cook who wrote it down"
    df = spark.createDataFrame([(1, f"Stir well. {wording}."), (2, "Stir well.")], "doc_id long, text string")
    assert [r["doc_id"] for r in licenses.find_licenses(df, [("House", wording)]).collect()] == [1]


def test_quality_counts_and_monotonic_trees(docs, texts):
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, None).collect()}
    assert (got[4]["n_words"], got[6]["n_words"], got[8]["word_chars"]) == (0, 0, 8) and got[8]["base_failed"]
    x = np.random.default_rng(0).random((500, 2))
    trees = quality.fit_trees(x, (x[:, 0] + 0.3 * x[:, 1] < 0.6).astype(float), [-1, 0], n_trees=20)
    line = np.stack([np.linspace(0, 1, 50), np.full(50, 0.5)], axis=1)
    score = trees.score(line)
    assert (np.diff(score) <= 1e-12).all() and score[0] > 0.8 > 0.2 > score[-1]


def test_toxicity_learns_a_word(spark):
    rows = [(i, _text(i, 40) + (" vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(df.drop("toxic"), df.drop("text"))
    wrong = [r for r in toxicity.score_toxicity(df, model).collect() if r["predicted"] != (r["doc_id"] % 4 == 0)]
    assert not wrong


def test_mix_reaches_targets(spark):
    rows = [(i, "ab"[i % 2] if i % 9 else None, 1 + i % 13) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(df, size=df["size"]).toPandas()
    by = got.assign(taken=got.copies * got["size"]).groupby("target").taken.sum()
    assert len(got) == 900 and got.copies.max() <= 3
    assert all(abs(taken - target) <= 13 for target, taken in by.items())


def test_url_rules(spark):
    urls = ["http://A.Example.net/en/x?q", "https://example.net/fr/", "ftp://x.org/fr/a#b", "example.net/en/", None, "http://net"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(
        df, url_filter.rule_table(spark, url_filter.PAGE_RULES)).collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("org/fr/", "allow"), 3: (None, "allow"),
                   4: (None, "allow"), 5: (None, "allow")}


def test_pair_model_is_a_distribution(spark):
    train = spark.createDataFrame([(1, "a b a c a b"), (2, "b a b"), (3, "c c a b a")], "doc_id long, text string")
    model = language_model.train_language_model(train, shards=3)
    # One-word texts: the chance of a word, then of the end; over all words and the end alone these sum to at most 1.
    tries = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b", "c", ""])], "doc_id long, text string")
    got = language_model.score_texts(tries, model).toPandas().sort_values("doc_id")
    assert (model.tokens, model.vocabulary) == (17, 4)
    assert got.n_known.tolist() == [2, 2, 2, 1] and 0 < (10**got.score).sum() <= 1


def test_fingerprints_recover_the_difference(spark):
    a, b = "\n".join(f"line {i}" for i in range(80)), "\n".join(f"line {i}" for i in range(40, 90))
    df = spark.createDataFrame([(a, b), (a, a), (None, "")], "a string, b string")
    rows = fingerprints.compare_versions(fingerprints.with_fingerprints(df, ["a", "b"]), "a", "b", "d").collect()
    assert [len(r["d_digests"]) for r in rows] == [50, 0, 0]
    assert [r["d_likeness"] for r in rows] == [40 / 90, 1.0, 1.0]


def test_notices_are_found_with_small_changes(spark):
    text = "Some text.\nReleased under the MIT License.\nThis is licensed under the GNU General Public License, version 3."
    df = spark.createDataFrame([(1, text), (2, "He lost his driving licence in the rain."), (3, None)], "doc_id long, text string")
    got = [(r["doc_id"], r["line"], r["license"], r["missing_words"]) for r in licenses.find_licenses(df).collect()]
    assert got == [(1, 2, "MIT", []), (1, 3, "GPL-3.0", ["work"])]


def test_every_notice_of_a_line_is_found(spark):
    # Notices put together for the test.
    text = ("Licensed under the MIT License or the Apache License, Version 2.0. More text. Licensed under CC BY-NC 4.0. "
            "Released under the license of the house. Licensed under CC BY-NC 4.0.")
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = [(r["license"], text[r["start_char"] : r["end_char"]]) for r in licenses.find_licenses(df).collect()]
    assert got == [("MIT", "under the MIT License"), ("Apache-2.0", "or the Apache License, Version 2.0"),
                   ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]


def test_notices_over_several_lines_are_found():
    matcher = licenses.NoticeMatcher(notices.standard_notices())
    for name in notices.FULL_TEXTS:  # with comment marks, wrapped anew, and on one line
        words = notices.full_text(name).split()
        for text in (notices.full_text(name).replace("\n", "\n# "), "/*\n * " + textwrap.fill(" ".join(words), 50).replace("\n", "\n * "),
                     "Before it. " + " ".join(words) + " And after it."):
            assert [found[2] for found in matcher.find(text)] == [name]
    header = notices.GNU_GRANT.format(work="program", kind="General", version="2").replace("\n", "\n// ")
    both = f"Some text.\n// {header}\n\nMore text.\n" + notices.full_text("MIT")
    assert [(found[2], both.count("\n", 0, found[0]) + 1) for found in matcher.find(both)] == [("GPL-2.0", 2), ("MIT", 7)]


def test_counts_follow_edits(spark):
    text, tokenizer = _text(5, 900), Tokenizer.from_file(tokens.default_tokenizer())
    edits = [(300, 40, "new words"), (0, 3, ""), (299, 1, ""), (10_000, 5, " tail")]
    df = spark.createDataFrame([(1, text, edits), (2, None, None)],
                               "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    got = {r["doc_id"]: r for r in token_counts.recount_tokens(df).collect()}
    for start, removed, inserted in edits:
        text = text[:start] + inserted + text[start + removed :]
    assert got[1]["edited_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert got[1]["encoded_chars"] < len(text) / 2 and got[2]["edited_tokens"] == 0


def test_stored_leaves_serve_later_edits(spark):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    edit = "array<struct<start:int,removed:int,inserted:string>>"
    wanted = {1: _text(6, 900), 2: "", 3: "short", 4: _text(7, 300)}
    table = token_counts.count_leaves(spark.createDataFrame(list(wanted.items()), "doc_id long, text string"))
    # Each turn continues from the texts and leaves that the one before returned; the second inserts a long text.
    for edits in ([(400, 30, "x y"), (10, 0, "in")], [(5, 2, _text(8, 500))], [(2000, 9, ""), (0, 1, None)]):
        rows = {r["doc_id"]: r for r in token_counts.recount_tokens(
            table.withColumn("edits", F.from_json(F.lit(json.dumps([dict(zip(("start", "removed", "inserted"), e)) for e in edits])), edit)),
            leaves_column="leaves", keep_texts=True).collect()}
        for i in wanted:
            for start, removed, inserted in edits:
                wanted[i] = wanted[i][:start] + (inserted or "") + wanted[i][start + removed :]
            assert rows[i]["text"] == wanted[i]
            assert rows[i]["edited_tokens"] == sum(x["tokens"] for x in rows[i]["leaves"]) == len(
                tokenizer.encode(wanted[i], add_special_tokens=False).ids)
        table = spark.createDataFrame([(i, r["text"], r["leaves"]) for i, r in rows.items()], table.schema)
    assert rows[1]["encoded_chars"] < 2000 < len(wanted[1])
    # Leaves that belong to another text are not used.
    other = table.withColumn("text", F.lit("two words")).withColumn("edits", F.lit(None).cast(edit))
    assert {r["n_tokens"] for r in token_counts.recount_tokens(other, leaves_column="leaves").collect()} == {
        len(tokenizer.encode("two words", add_special_tokens=False).ids)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(empty).count() == packing.pack_documents(empty).count() == 0
    assert mixing.mix_sources(empty).count() == licenses.find_licenses(empty).count() == 0


def test_sketches_rule_out_no_similar_set():
    """Sets at every distance from a first one: those within the limit are never ruled out, unrelated ones are."""
    rng = np.random.default_rng(5)
    for size in (3, 40, 900):
        first = rng.integers(0, 2**63, size).astype(np.uint64)
        for kept in range(0, size + 1, max(1, size // 20)):
            other = np.concatenate([first[:kept], rng.integers(0, 2**63, size - kept).astype(np.uint64)])
            n = np.array([size, size])
            sketches = near_duplicates.parity_sketches(np.concatenate([first, other]), np.array([0, size, 2 * size]))
            possible = near_duplicates.may_be_similar(sketches.to_pylist(), n, 80)
            if 100 * kept >= 80 * (2 * size - kept):
                assert possible.all()
            if kept == 0 and size > 3:
                assert not possible.any()
            stranger = near_duplicates.parity_sketches(rng.integers(0, 2**63, 3 * size).astype(np.uint64), np.array([0, 3 * size]))
            three = near_duplicates.may_be_similar(sketches.to_pylist() + stranger.to_pylist(), np.append(n, 3 * size), 80)
            assert three[:2].all() or 100 * kept < 80 * (2 * size - kept)
