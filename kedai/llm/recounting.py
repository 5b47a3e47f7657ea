"""Keep token counts of documents current while their texts are edited, without encoding them anew.

Each document has a segment tree: its leaves are stretches of text that the tokenizer always separates, its nodes hold
the characters and tokens below them. An edit is found by walking down the sums; only the leaves that it touches are
encoded again, joined with a neighbour where their border is no longer one that the tokenizer respects. The sums can be
stored beside the text, so that the next edits start from them.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.encoding import CUT, Output, TokenEncoder, encoder, rows, shared_tokenizer
from kedai.llm.sanitize import personal_data
from kedai.session import ship_package

LEAF = 512


class TokenTree:
    """The leaves of one text, and sums of characters and tokens as heaps: node ``i`` has children ``2i`` and ``2i+1``.

    With the sums of an earlier tree of the same text nothing is encoded.
    """

    def __init__(self, text: str, own: TokenEncoder, leaf: int = LEAF, chars: list[int] | None = None,
                 tokens: list[int] | None = None):
        self.own, self.leaves, at = own, [], 0
        self.changed: set[int] = set()
        self.encoded = 0
        if chars and tokens and len(chars) == len(tokens) and chars[1] == len(text):
            self.size, self.chars, self.tokens = len(chars) // 2, chars, tokens
            for size in chars[self.size:]:
                self.leaves.append(text[at:at + size])
                at += size
            return
        while len(text) - at > leaf and own.by_word and (cut := CUT.search(text, at + leaf)):
            self.leaves.append(text[at:cut.start()])
            at = cut.start()
        self.leaves.append(text[at:])
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * 2 * self.size, [0] * 2 * self.size
        for i, part in enumerate(self.leaves):
            self.chars[self.size + i], self.tokens[self.size + i] = len(part), self._count(part)
            self.encoded += len(part)
        for i in range(self.size - 1, 0, -1):
            self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
            self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _count(self, text: str) -> int:
        return len(self.own.encode(text)) // 4

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character before ``at`` (the first for 0), and the characters before that leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if before + self.chars[node] < at:
                before += self.chars[node]
                node += 1
        return node - self.size, before

    def _set(self, leaf: int, text: str) -> None:
        node, more = self.size + leaf, len(text) - len(self.leaves[leaf])
        self.leaves[leaf] = text
        self.changed.add(leaf)
        while node and more:
            self.chars[node] += more
            node //= 2

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``."""
        (first, before), (last, _) = self._find(start), self._find(end)
        part = "".join(self.leaves[first:last + 1])
        part = part[:start - before] + text + part[end - before:]
        filled = [i for i in range(first) if self.leaves[i]][-1:]
        while part and filled and not CUT.match(self.leaves[filled[0]][-1] + part[0], 1):
            part, first = self.leaves[filled[0]] + part, filled[0]
            filled = [i for i in range(first) if self.leaves[i]][-1:]
        after = next((i for i in range(last + 1, len(self.leaves)) if self.leaves[i]), None)
        while part and after is not None and not CUT.match(part[-1] + self.leaves[after][0], 1):
            part, last = part + self.leaves[after], after
            after = next((i for i in range(last + 1, len(self.leaves)) if self.leaves[i]), None)
        self._set(first, part)
        for i in range(first + 1, last + 1):
            self._set(i, "")

    def recount(self) -> int:
        """Encode the changed leaves and return the tokens of the whole text."""
        for leaf in self.changed:
            node, more = self.size + leaf, self._count(self.leaves[leaf]) - self.tokens[self.size + leaf]
            self.encoded += len(self.leaves[leaf])
            while node and more:
                self.tokens[node] += more
                node //= 2
        self.changed.clear()
        return self.tokens[1]


def recount_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of each document before and after its ``edits``, an array of ``start``, ``end``, ``text``.

    Positions are code points of the text before any edit. Of overlapping edits the earlier one ends where the next
    starts. Returns ``doc_id``, ``tokens_before``, ``tokens``, ``encoded_chars`` (encoded again for the edits), and
    ``char_sums`` and ``token_sums``, the tree of the edited text.

    If ``docs`` has these two columns from an earlier call, beside the text as that call left it, texts are not encoded
    anew; a null tree, or one of another length than its text, is built again. Null or empty texts and null edits count
    as empty, repeated rows are counted each on their own, other columns are not read, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    definition = shared_tokenizer(docs.sparkSession, tokenizer_file)
    schema = pa.schema([("doc_id", pa.int64()), ("tokens_before", pa.int64()), ("tokens", pa.int64()),
                        ("encoded_chars", pa.int64()), ("char_sums", pa.list_(pa.int64())),
                        ("token_sums", pa.list_(pa.int64()))])

    def recount(batches):
        own, out = encoder(definition), Output(schema)
        for doc_id, text, edits, *stored in rows(batches):
            tree = TokenTree(text or "", own, LEAF, *stored)
            before, limit, tree.encoded = tree.tokens[1], len(text or ""), 0
            for edit in sorted(edits or [], key=lambda e: (e["start"], e["end"]), reverse=True):
                tree.replace(min(edit["start"], limit), min(edit["end"], limit), edit["text"] or "")
                limit = min(edit["start"], limit)
            out.add((doc_id, before, tree.recount(), tree.encoded, tree.chars, tree.tokens), 16 * len(tree.chars))
            if out.full():
                yield out.take()
        yield out.take()

    stored = [c for c in ("char_sums", "token_sums") if {"char_sums", "token_sums"} <= set(docs.columns)]
    return docs.select("doc_id", "text", "edits", *stored).mapInArrow(
        recount, "doc_id long, tokens_before long, tokens long, encoded_chars long, char_sums array<long>, "
                 "token_sums array<long>")


def tokens_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has before and after its personal data is replaced by placeholders."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    edits = F.transform(personal_data(F.coalesce("text", F.lit(""))), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("text")))
    return recount_tokens(docs.select("doc_id", "text", edits.alias("edits"))).select(
        "doc_id", "tokens_before", "tokens", "encoded_chars")
