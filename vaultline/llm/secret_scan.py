"""Find secrets in documents: passwords and tokens that are assigned, access keys, long hexadecimal keys, and tokens
that carry a checksum of their own.

An Aho-Corasick automaton runs over all texts of a batch at once and tells where a
keyword stands.  Only there a regular expression is tried, anchored at the keyword.
Kinds that embed a checksum are kept only if it holds, so look-alikes are left out.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import slices, utf8

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
HEX_LENGTH = 24


def crc_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix, written in base 62."""
    body, mark = token.split("_", 1)[1][:-6], token[-6:]
    value = 0
    for letter in mark:
        value = value * 62 + BASE62.index(letter)
    return value == zlib.crc32(body.encode())


def base58_holds(key: str) -> bool:
    """Whether the last four bytes of a base-58 number are the start of the others' double SHA-256."""
    value = 0
    for letter in key:
        value = value * 58 + BASE58.index(letter)
    data = value.to_bytes(max(4, (value.bit_length() + 7) // 8), "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


class Rule(NamedTuple):
    """One kind of secret: the words it begins with, its form, and what a match must fulfil."""

    kind: str
    keywords: tuple[str, ...]
    form: re.Pattern[str]
    valid: Callable[[re.Match[str]], bool]
    has_checksum: bool = False


RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
         lambda m: len(m[2]) >= 6),
    Rule("access", ("AKIA",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    # Runs of hexadecimal digits begin with no word; they are found in a copy that writes every such digit alike.
    Rule("hex", (), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= HEX_LENGTH),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
         lambda m: crc_holds(m[0]), True),
    Rule("npm", ("npm_",), re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: crc_holds(m[0]), True),
    Rule("wallet", ("xprv",), re.compile(rf"xprv[{BASE58}]{{107}}(?![0-9A-Za-z])"), lambda m: base58_holds(m[0]), True),
)
KINDS = [r.kind for r in RULES]
HEX = KINDS.index("hex")
HEX_DIGITS = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))  # digits become x, all else a space


class SecretFinder:
    """Finds all secrets in a column of texts."""

    def __init__(self) -> None:
        self.words, self.runs = ahocorasick.Automaton(), ahocorasick.Automaton()
        for number, rule in enumerate(RULES):
            for word in rule.keywords:
                self.words.add_word(word.lower(), (number, len(word)))
        self.runs.add_word("x" * HEX_LENGTH, HEX_LENGTH)
        self.words.make_automaton()
        self.runs.make_automaton()

    def _hits(self, data: bytes) -> np.ndarray:
        """(first byte, rule) of every keyword and of parts of every long run of hexadecimal digits, in order."""
        hits = [(end - size + 1, rule) for end, (rule, size) in self.words.iter(data.lower().decode("latin-1"))]
        hits += [(end - size + 1, HEX) for end, size in self.runs.iter_long(data.translate(HEX_DIGITS).decode("latin-1"))]
        return np.array(sorted(hits), np.int64).reshape(-1, 2)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text its secrets, in order of place and then of ``KINDS``; a kind's own matches do not overlap."""
        # A line end after each text keeps words and runs from going on in the next one.
        data, starts = utf8(pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n"))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        hits = self._hits(data)
        rows = np.searchsorted(starts, hits[:, 0], "right") - 1
        for row, at in groupby(range(len(hits)), rows.__getitem__):
            text = texts[row].as_py()
            # Bytes that begin a character, counted up to each hit, give its place in characters.
            begins = np.cumsum((np.frombuffer(data[starts[row] : starts[row + 1]], np.uint8) & 0xC0) != 0x80)
            end = [0] * len(RULES)
            for k in at:
                place, kind = int(begins[hits[k, 0] - starts[row]]) - 1, int(hits[k, 1])
                match = RULES[kind].form.match(text, place) if place >= end[kind] else None
                if match:
                    end[kind] = match.end()
                    if RULES[kind].valid(match):
                        found[row].append({"kind": KINDS[kind], "start_char": place, "end_char": match.end(),
                                           "has_checksum": RULES[kind].has_checksum})
        return found


SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start_char", pa.int32()), ("end_char", pa.int32()),
                              ("has_checksum", pa.bool_())]))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, secrets) for every row: kind, start_char, end_char (from 0, the end not included) and has_checksum.

    The secrets themselves are not copied out.  ``has_checksum`` marks kinds that are
    reported only if the checksum inside them holds.  NULL and empty texts have no
    secrets; repeated rows each give theirs; an empty table gives an empty result;
    columns other than the two named are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder()
        for batch in slices(batches):
            found = pa.array(finder.find(batch.column("text")), SECRETS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "secrets"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc_id {kind}, secrets array<struct<kind: string, start_char: int, end_char: int, "
                                   "has_checksum: boolean>>")


def _written(secrets: Column) -> Column:
    """Secrets as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start_char"], s["end_char"])), ",")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """How many assigned secrets, access keys and hexadecimal keys each document holds, and where all its secrets are."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(_written(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
