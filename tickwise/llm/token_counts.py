"""Token counts of documents that are edited, without encoding them again as a whole."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as that pattern knows it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with the white space before them. No token reaches over their borders, whatever follows.
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Words in a leaf of a new tree, and most words that one Python worker keeps the counts of.
LEAF_WORDS, KEPT_WORDS = 16, 1_000_000


class WordCounts(dict):
    """Tokens of a word with the white space before it, worked out when first asked for."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> int:
        n = len(self.encoding.encode_ordinary(word))
        if len(word) <= 40:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = n
        return n

    def of_text(self, text: str) -> int:
        return sum(map(self.__getitem__, WORDS.findall(text)))


@cache
def word_counts(ranks_file: str) -> WordCounts:
    """One per vocabulary and Python worker."""
    return WordCounts(ranks_file)


def leaves(text: str, counts: WordCounts) -> tuple[list[int], list[int]]:
    """Characters and tokens of each leaf, LEAF_WORDS words at a time."""
    words = WORDS.findall(text)
    parts = [words[i:i + LEAF_WORDS] for i in range(0, len(words), LEAF_WORDS)]
    return [sum(map(len, p)) for p in parts], [sum(map(counts.__getitem__, p)) for p in parts]


class SegmentTree:
    """Sums of characters and tokens over the leaves of one document; node 1 has the whole."""

    def __init__(self, text: str, chars: list[int], tokens: list[int], counts: WordCounts):
        self.counts, self.encoded = counts, 0
        parts, at = [], 0
        for n in chars:
            parts.append(text[at:at + n])
            at += n
        self._build(parts, list(chars), list(tokens))

    def _build(self, parts: list[str], chars: list[int], tokens: list[int]) -> None:
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        pad = self.size - len(chars)
        self.parts = parts + [""] * pad
        self.chars, self.tokens = [0] * self.size + chars + [0] * pad, [0] * self.size + tokens + [0] * pad
        for i in range(self.size - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        for x in (self.chars, self.tokens):
            x[i] = x[2 * i] + x[2 * i + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it begins."""
        i, begin = 1, 0
        while i < self.size:
            i *= 2
            if at - begin >= self.chars[i]:
                begin, i = begin + self.chars[i], i + 1
        return i - self.size, begin

    def edit(self, at: int, removed: int, added: str) -> None:
        """Replace ``removed`` characters from ``at`` on by ``added`` and update the sums.

        Only the leaves that the edit touches are encoded again, with a leaf on either side as
        context, since an edit at a border can join two words. Their words are dealt to these leaves
        again; if they have become too many, the tree gets more leaves. A place beyond the text is its end.
        """
        at = min(max(at, 0), self.chars[1])
        end = min(at + max(removed, 0), self.chars[1])
        # The leaves of the characters before and after the edit, and one more on each side.
        first, begin = self._leaf(max(at - 1, 0))
        first, begin = self._leaf(max(begin - 1, 0))
        last, start = self._leaf(min(end, max(self.chars[1] - 1, 0)))
        last, _ = self._leaf(min(start + self.chars[last + self.size], max(self.chars[1] - 1, 0)))
        text = "".join(self.parts[first:last + 1])
        text = text[:at - begin] + added + text[end - begin:]
        self.encoded += len(text)
        words, places = WORDS.findall(text), last - first + 1
        n = max(LEAF_WORDS, -(-len(words) // places))
        n = n if n <= 2 * LEAF_WORDS else LEAF_WORDS
        parts = ["".join(words[i:i + n]) for i in range(0, len(words), n)]
        tokens = [self.counts.of_text(p) for p in parts]
        if len(parts) > places:
            others = [i for i in range(self.size) if self.parts[i] and not first <= i <= last]
            before, after = [i for i in others if i < first], [i for i in others if i > last]
            self._build(
                [self.parts[i] for i in before] + parts + [self.parts[i] for i in after],
                [self.chars[i + self.size] for i in before] + [len(p) for p in parts] + [self.chars[i + self.size] for i in after],
                [self.tokens[i + self.size] for i in before] + tokens + [self.tokens[i + self.size] for i in after],
            )
            return
        none = places - len(parts)
        for leaf, part, count in zip(range(first, last + 1), parts + [""] * none, tokens + [0] * none):
            self.parts[leaf] = part
            i = leaf + self.size
            self.chars[i], self.tokens[i] = len(part), count
            while i > 1:
                i //= 2
                self._sum(i)

    def text(self) -> str:
        return "".join(self.parts)

    def leaves(self) -> tuple[list[int], list[int]]:
        kept = [i for i in range(self.size, 2 * self.size) if self.chars[i]]
        return [self.chars[i] for i in kept], [self.tokens[i] for i in kept]


TREE = {"n_tokens": T.LongType(), "leaf_chars": T.ArrayType(T.IntegerType()), "leaf_tokens": T.ArrayType(T.IntegerType())}


def token_trees(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Count the tokens of every text and keep the counts of its leaves.

    Adds ``n_tokens``, ``leaf_chars`` and ``leaf_tokens`` to ``doc_id``, ``text`` and, if there,
    ``edits``. Null and empty texts have no tokens and no leaves.
    """
    names = [c for c in ("doc_id", "text", "edits") if c in docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(ranks_file)
        for b in batches:
            found = [leaves(t.as_py() or "", counts) for t in b.column("text")]
            chars, tokens = ([x[i] for x in found] for i in (0, 1))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(map(sum, tokens), pa.int64()), pa.array(chars, lists), pa.array(tokens, lists)], [*names, *TREE])

    schema = T.StructType([docs.schema[c] for c in names] + [T.StructField(c, t) for c, t in TREE.items()])
    return docs.select(*names).mapInArrow(run, schema)


def recount_edited(trees: DataFrame, ranks_file: str) -> DataFrame:
    """Apply each document's ``edits`` and bring its token count up to date.

    ``trees`` as ``token_trees`` gives them, with ``edits``: an array of (at, removed, added) in
    the order of editing, places counting characters of the text as it then is. Returns
    ``doc_id``, ``text`` and the tree after the edits, ``n_before`` (tokens before them) and
    ``n_encoded`` (characters that were encoded again). Null edits and edits without a place do
    nothing; null texts are edited as empty ones. Repeated rows are edited each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(ranks_file)
        for b in batches:
            rows = []
            for doc_id, text, edits, before, chars, tokens in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "edits", *TREE))):
                tree = SegmentTree(text or "", chars, tokens, counts)
                for e in edits or ():
                    if e and e["at"] is not None:
                        tree.edit(e["at"], e["removed"] or 0, e["added"] or "")
                rows.append((doc_id, tree.text(), tree.tokens[1], *tree.leaves(), before, tree.encoded))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [b.schema.field("doc_id").type, pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "text", *TREE, "n_before", "n_encoded"])

    schema = T.StructType([trees.schema["doc_id"], T.StructField("text", T.StringType())] + [T.StructField(c, t) for c, t in TREE.items()])
    schema.add("n_before", T.LongType()).add("n_encoded", T.LongType())
    return trees.select("doc_id", "text", "edits", *TREE).mapInArrow(run, schema)
