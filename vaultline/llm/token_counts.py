"""Token counts that follow edits without encoding whole texts again.

A text is cut at white space into leaves of a few hundred characters.  A segment
tree over the leaves keeps the characters and tokens below each node.  An edit
finds its leaves by the character sums; only these, and a neighbour where the
edit joined two words, are encoded again, and the sums above them are renewed.

``count_leaves`` makes the leaf counts of a corpus once, to be kept as a table with
its texts.  ``recount_tokens`` builds the trees from them, so it encodes only what
edits touch, and can return the edited texts with their leaves for the next edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import Words, slices, sums
from vaultline.llm.tokens import WordEncoder, read_tokenizer

LEAF_CHARS = 256
LEAVES = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
SPACE = re.compile(r"[\x20\x09-\x0D]")


def leaves_of(text: str) -> list[str]:
    """The text in pieces of at least ``LEAF_CHARS`` characters; all but the first begin with white space."""
    cuts = [0]
    while found := SPACE.search(text, cuts[-1] + LEAF_CHARS):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountTree:
    """Sums of one number per leaf: node k has the children 2k and 2k + 1, and the leaves come last."""

    def __init__(self, values: list[int]) -> None:
        self.width = 1 << (len(values) - 1).bit_length()
        self.sums = [0] * self.width + values + [0] * (self.width - len(values))
        for k in range(self.width - 1, 0, -1):
            self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]

    @property
    def total(self) -> int:
        return self.sums[1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and the position inside it; the end belongs to the last filled leaf."""
        node = 1
        while node < self.width:
            node *= 2
            if position > self.sums[node] or position == self.sums[node] and self.sums[node + 1]:
                position -= self.sums[node]
                node += 1
        return node - self.width, position

    def put(self, leaf: int, value: int) -> None:
        node, change = leaf + self.width, value - self.sums[leaf + self.width]
        while node and change:
            self.sums[node] += change
            node //= 2


def apply_edits(leaves: list[str], edits: list[dict]) -> set[int]:
    """Change ``leaves`` by edits in turn and return the leaves to encode again.

    An edit has a start, a number of characters removed there and the text
    inserted; what lies beyond the text's end is cut off.
    """
    chars, changed = CountTree([len(x) for x in leaves]), set()
    for edit in edits:
        start = min(max(edit["start"] or 0, 0), chars.total)
        end = min(start + max(edit["removed"] or 0, 0), chars.total)
        (first, at), (last, stop) = chars.find(start), chars.find(end)
        new = leaves[first][:at] + (edit["inserted"] or "") + leaves[last][stop:]
        # Where no white space is left between this region and a neighbour, they may share a word.
        while True:
            before = next((k for k in range(first - 1, -1, -1) if leaves[k]), None)
            after = next((k for k in range(last + 1, len(leaves)) if leaves[k]), None)
            if before is not None and not (new and SPACE.match(new[0]) or SPACE.match(leaves[before][-1])):
                first, new = before, leaves[before] + new
            elif after is not None and not (new and SPACE.match(new[-1]) or SPACE.match(leaves[after][0])):
                last, new = after, new + leaves[after]
            else:
                break
        for k in range(first, last + 1):
            leaves[k] = new if k == first else ""
            chars.put(k, len(leaves[k]))
            changed.add(k)
    return changed


def _leaf_counter(definition: str):
    """A function from texts to their numbers of tokens."""
    encoder = WordEncoder(definition)

    def tokens(texts: list[str]) -> list[int]:
        words = Words(pa.array(texts, pa.string()))
        return sums(encoder.counts(words), words.starts).tolist()

    return tokens


def _stored_leaves(text: str, leaves: list[dict] | None) -> tuple[list[str], list[int]] | None:
    """The pieces of a text and their tokens by its stored leaves; None without leaves or if they are another text's."""
    if not leaves or sum(x["chars"] for x in leaves) != len(text):
        return None
    ends = list(accumulate(x["chars"] for x in leaves))
    return [text[a:b] for a, b in zip([0, *ends], ends)], [x["tokens"] for x in leaves]


def _with_tokens(pieces: list[list[str]], tokens) -> list[list[tuple[str, int]]]:
    """Each list's pieces with their numbers of tokens, all encoded at once."""
    counts = iter(tokens([x for own in pieces for x in own]))
    return [[(x, next(counts)) for x in own] for own in pieces]


def count_leaves(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's doc_id and text with its leaves, an array of (chars, tokens) in order.

    NULL and empty texts have one empty leaf.  Repeated rows are counted alike; an
    empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _leaf_counter(definition.value)
        for batch in slices(batches):
            found = _with_tokens([leaves_of(t or "") for t in batch.column("text").to_pylist()], tokens)
            leaves = [[{"chars": len(x), "tokens": n} for x, n in own] for own in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, LEAVES)], ["doc_id", "text", "leaves"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {kind}, text string, leaves array<struct<chars:int,tokens:int>>")


def recount_tokens(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text",
                   edits_column: str = "edits", leaves_column: str | None = None, keep_texts: bool = False) -> DataFrame:
    """Count the tokens of every text before and after its edits.

    ``edits`` is an array of (start, removed, inserted), applied in turn.
    Returns doc_id, n_tokens, edited_tokens, n_chars, edited_chars and
    encoded_chars, the characters encoded again because of edits; with
    ``keep_texts`` also the edited text and its leaves.  ``leaves_column`` holds
    leaves from ``count_leaves`` or an earlier call; texts whose leaves are NULL or
    do not add up to their length are encoded whole.  NULL counts as an empty text
    or as no edits.  Repeated rows are counted alike; an empty table gives an empty
    result.
    """
    leaves = F.col(leaves_column) if leaves_column else F.lit(None)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                         F.col(edits_column).alias("edits"), leaves.cast("array<struct<chars:int,tokens:int>>").alias("leaves"))
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    names = ["n_tokens", "edited_tokens", "n_chars", "edited_chars", "encoded_chars"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _leaf_counter(definition.value)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            known = [_stored_leaves(t, own) for t, own in zip(texts, batch.column("leaves").to_pylist())]
            whole = iter(_with_tokens([leaves_of(t) for t, own in zip(texts, known) if own is None], tokens))
            known = [own or tuple(map(list, zip(*next(whole)))) for own in known]
            trees = [CountTree(counts) for _, counts in known]
            rows = [[t.total for t in trees], [], [len(t) for t in texts], [], []]
            # A changed leaf is cut anew, so that leaves stay short however much text edits insert.
            changed = [sorted(apply_edits(pieces, edits or [])) for (pieces, _), edits in zip(known, batch.column("edits").to_pylist())]
            renewed = iter(_with_tokens([leaves_of(pieces[k]) for (pieces, _), ks in zip(known, changed) for k in ks], tokens))
            edited = []
            for tree, (pieces, counts), ks in zip(trees, known, changed):
                new = {k: next(renewed) for k in ks}
                for k, parts in new.items():
                    tree.put(k, sum(n for _, n in parts))
                own = [x for k, leaf in enumerate(zip(pieces, counts)) for x in new.get(k, [leaf]) if x[0]] or [("", 0)]
                edited.append(own)
                rows[1].append(tree.total)
                rows[3].append(sum(len(x) for x, _ in own))
                rows[4].append(sum(len(pieces[k]) for k in ks))
            columns = [batch.column("doc_id"), *(pa.array(r, pa.int64()) for r in rows)]
            if keep_texts:
                columns += [pa.array(["".join(x for x, _ in own) for own in edited], pa.string()),
                            pa.array([[{"chars": len(x), "tokens": n} for x, n in own] for own in edited], LEAVES)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, *(["text", "leaves"] if keep_texts else [])])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}" + (
        ", text string, leaves array<struct<chars:int,tokens:int>>" if keep_texts else ""))
