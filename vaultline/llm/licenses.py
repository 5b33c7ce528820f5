"""Find licence notices in documents by conditional compression.

Texts that use a word of licence language are searched as one run of words, so
line breaks and comment marks do not matter.  Short runs of words shared with a
template show where it may stand: a place is passed over only if more words must
have changed there than allowed.  Each place is compressed with zstandard on its
own and with the template as a raw dictionary, and the saved bytes rank the
templates.  A word-by-word comparison confirms a notice and tells which words are
missing or added.  Of notices that overlap, the one that saves most bytes is kept;
if they save the same, the one whose wording differs least.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.notices import standard_notices
from vaultline.llm.text import slices

CANDIDATE = r"(?i)licen[cs]e|copyright|permission|warrant|redistribut|public domain"
# A notice is confirmed if missing and added words come to at most this share of the template's words.
MAX_CHANGED = 0.25
# Punctuation, comment marks among it, belongs to no word; a version such as 2.0 is one word.
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
COMMENT_WORD = re.compile(r"(?im)^(?:[ \t]*@?(?:rem|dnl)|c)(?=[ \t])")
# Templates from this many words on are looked for by runs of three words, shorter ones by pairs.
LONG = 40


def closest_part(matcher: difflib.SequenceMatcher) -> tuple[int, int, list[str], list[str]]:
    """The part of the first sequence that is closest to the second, as its first word and the one after its last,
    with the words of the second that it lacks and its own words that are new."""
    block, template = matcher.a, matcher.b
    same = [m for m in matcher.get_matching_blocks() if m.size]
    best, gain, first = (0, 0, 0), 0, 0
    for k, m in enumerate(same):
        gain -= m.a - same[k - 1].a - same[k - 1].size if k else 0
        if gain <= 0:  # what came before adds more words than it explains
            gain, first = 0, k
        gain += m.size
        best = max(best, (gain, first, k + 1))
    same = same[best[1] : best[2]]
    if not same:
        return 0, 0, template, []
    in_template = {k for m in same for k in range(m.b, m.b + m.size)}
    in_block = {k for m in same for k in range(m.a, m.a + m.size)}
    start, end = same[0].a, same[-1].a + same[-1].size
    return (start, end, [w for k, w in enumerate(template) if k not in in_template],
            [block[k] for k in range(start, end) if k not in in_block])


class Template:
    """One notice: its words, those among them that must not be missing, and how to compress with it."""

    def __init__(self, name: str, text: str) -> None:
        self.name, self.words = name, [w.lower() for w in WORD.findall(text)]
        self.needed = {w.lower() for mark in re.findall(r"\*(\w\S*?)\*", text) for w in WORD.findall(mark)}
        self.limit = int(MAX_CHANGED * len(self.words))
        self.run = 3 if len(self.words) >= LONG else 2
        # A changed word breaks at most ``run`` of the template's runs.
        self.least = max(1, len(self.words) - self.run + 1 - self.run * self.limit)
        self.matcher = difflib.SequenceMatcher(None, [], self.words, autojunk=False)
        self.compressor = zstandard.ZstdCompressor(
            level=3, write_content_size=False, write_dict_id=False, dict_data=zstandard.ZstdCompressionDict(
                " ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


class NoticeMatcher:
    """Finds all notices in a text.  A template has two words or more."""

    def __init__(self, notices: list[tuple[str, str]]) -> None:
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.templates = [Template(name, text) for name, text in notices]
        self.longest = max((len(t.words) for t in self.templates), default=0)
        self.codes = {w: k for k, w in enumerate(sorted({w for t in self.templates for w in t.words}))}
        self.limits, self.least = (np.array([getattr(t, x) for t in self.templates], np.int64) for x in ("limit", "least"))
        self.runs = {}
        for run in (2, 3):
            found = [(key, k, at) for k, t in enumerate(self.templates) if t.run == run
                     for at, key in enumerate(self._keys(t.words, run).tolist())]
            self.runs[run] = np.array(sorted(found), np.int64).reshape(-1, 3).T

    def _keys(self, words: list[str], run: int) -> np.ndarray:
        """A number for each run of words, -1 if one of them is in no template."""
        code = np.array([self.codes.get(w, -1) for w in words], np.int64)
        parts = [code[k : max(0, len(code) - run + 1 + k)] for k in range(run)]
        key = np.zeros(len(parts[0]), np.int64)
        for part in parts:
            key = key * len(self.codes) + part
        return np.where(np.min(parts, axis=0) < 0, -1, key)

    def _places(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Template and first word, counted from ``-longest``, where enough runs agree; in order."""
        step = len(words) + 2 * self.longest + 1
        places = []
        for run, (keys, template, position) in self.runs.items():
            own = self._keys(words, run) if len(words) >= run else np.zeros(0, np.int64)
            low = np.searchsorted(keys, own)
            n = np.searchsorted(keys, own, "right") - low
            pair = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            begin = np.repeat(np.arange(len(own)), n) - position[pair] + self.longest
            place = np.sort(template[pair] * step + begin)
            kind = place // step
            agree = np.searchsorted(place, place + self.limits[kind], "right") - np.arange(len(place))
            places.append(np.unique(place[agree >= self.least[kind]]))
        for place in np.sort(np.concatenate(places)).tolist():
            yield place // step, place % step - self.longest

    def find(self, text: str) -> list[tuple[int, int, str, int, list[str], list[str]]]:
        """Start, end, licence, saved bytes, missing and added words of each notice, in order of place."""
        at = [m.span() for m in WORD.finditer(COMMENT_WORD.sub(lambda m: " " * len(m[0]), text))]
        words = [text[a:b].lower() for a, b in at]
        found, done = [], (-1, 0)
        for kind, begin in self._places(words):
            if (kind, begin) < done:
                continue
            t = self.templates[kind]
            done = kind, begin + t.limit + 1
            low = max(0, begin)
            t.matcher.set_seq1(words[low : begin + len(t.words) + 2 * t.limit])
            first, last, missing, added = closest_part(t.matcher)
            changed = len(missing) + len(added)
            if changed > t.limit or t.needed.intersection(missing):
                continue
            block = " ".join(words[low + first : low + last]).encode()
            saved = len(self.plain.compress(block)) - len(t.compressor.compress(block))
            if saved > 0:
                found.append((-saved, changed, t.name, low + first, low + last, missing, added))
                done = max(done, (kind, low + last - t.limit))
        kept = []
        for notice in sorted(found):
            if all(notice[4] <= other[3] or other[4] <= notice[3] for other in kept):
                kept.append(notice)
        return [(at[first][0], at[last - 1][1], name, -saved, missing, added)
                for saved, _, name, first, last, missing, added in sorted(kept, key=lambda notice: notice[3])]


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per confirmed notice: doc_id, line (from 1), license, saved_bytes, missing_words, added_words, and its
    place in the text as start_char and end_char (from 0, the end not included).

    All notices of all texts are found, also several on one line and those that run
    over lines.  NULL and empty texts have no notice; repeated rows each give theirs;
    an empty table gives an empty result.  ``notices`` are licence and wording, the standard ones by default.
    """
    notices = standard_notices() if notices is None else notices
    # Texts without a word of licence language are passed over only if every notice has one.
    words = CANDIDATE if all(re.search(CANDIDATE, wording) for _, wording in notices) else ""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(notices)
        for batch in slices(batches):
            batch = batch.filter(pc.match_substring_regex(batch.column("text").fill_null(""), words))
            found = [(row, text.count("\n", 0, notice[0]) + 1, *notice)
                     for row, text in enumerate(batch.column("text").to_pylist()) for notice in matcher.find(text)]
            row, line, start, end, name, saved, missing, added = zip(*found) if found else [()] * 8
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(line, pa.int32()),
                 pa.array(name, pa.string()), pa.array(saved, pa.int32()), pa.array(missing, pa.list_(pa.string())),
                 pa.array(added, pa.list_(pa.string())), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                ["doc_id", "line", "license", "saved_bytes", "missing_words", "added_words", "start_char", "end_char"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc_id {kind}, line int, license string, saved_bytes int, missing_words array<string>, "
                                   "added_words array<string>, start_char int, end_char int")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
