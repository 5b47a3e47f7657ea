"""Find stretches of text that repeat themselves over and over, and cut them down to one period.

A run is a stretch of words with smallest period ``q`` that is at least ``4 q`` words long and can't be extended. Every
run has a Lyndon root: a position where the longest Lyndon word, for one of the two orders of the alphabet, is one
period long. So each position gives two candidates, which are extended in both directions by longest common extensions.
These come from suffix trees of the words and of their reversal: the extension of two suffixes is the depth of their
lowest common ancestor, the least depth between their leaves on an Euler tour, found in constant time.

Words that can't lie in a run are left out first. A run repeats each of its three-word sequences at least three times,
so stretches without such repetition, most of an ordinary text, need no tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.encoding import Output, rows
from kedai.session import ship_package

LEAST_WORDS = 6
LEAST_PERIODS = 4


def repetitive_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Parts of the text that hold all runs: each three-word sequence occurs three times or more within its part.

    Sequences are counted by hash, so a part may hold too much but never too little.
    """
    n = len(words)
    if n < LEAST_WORDS:
        return []
    code = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    mixed = (code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + code[2:]
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(24)
    found, todo = [], [(0, n - 2)]
    while todo:
        start, end = todo.pop()
        part = (mixed[start:end] % np.uint64(8 * (end - start) + 1)).astype(np.int64)
        often = np.bincount(part)[part] >= 3
        if often.all():
            found.append((start, end + 2))
            continue
        edge = np.flatnonzero(np.diff(often, prepend=False, append=False))
        todo += [(start + int(a), start + int(b)) for a, b in edge.reshape(-1, 2) if b - a >= LEAST_WORDS - 2]
    return sorted(found)


def suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's suffix tree of a text whose last symbol occurs once: edge starts, edge ends and children of each node."""
    n = len(text)
    start, end, link, children = [0], [0], [0], [{}]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        last = 0
        while waiting:
            if not length:
                edge = i
            branch = children[node]
            child = branch.get(text[edge])
            if child is None:
                branch[text[edge]] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                children.append(None)
                if last:
                    link[last] = node
                last = node
            else:
                span = min(end[child], i + 1) - start[child]
                if length >= span:
                    edge, length, node = edge + span, length - span, child
                    continue
                at = start[child] + length
                if text[at] == symbol:
                    length += 1
                    if last:
                        link[last] = node
                    break
                middle, leaf = len(start), len(start) + 1
                branch[text[edge]] = middle
                start += (start[child], i)
                end += (at, n)
                link += (0, 0)
                children += ({symbol: leaf, text[at]: child}, None)
                start[child] = at
                if last:
                    link[last] = middle
                last = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, children


class Extensions:
    """Longest common extensions to the right of any two positions of a text, from its suffix tree."""

    def __init__(self, text: list[int]):
        text = [*text, 0]
        start, end, children = suffix_tree(text)
        # An Euler tour in the order of the symbols; between two leaves only the least depth matters.
        suffixes, turns, turn, stack = [], [], 0, [(0, 0, 0)]
        while stack:
            node, depth, above = stack.pop()
            turn = min(turn, above)
            if children[node] is None:
                suffixes.append(start[node] - depth)
                turns.append(turn)
                turn = len(text)
            else:
                below = depth + end[node] - start[node]
                stack += [(child, below, below) for _, child in sorted(children[node].items(), reverse=True)]
        self.rank = np.empty(len(text), np.int64)
        self.rank[suffixes] = np.arange(len(text))
        self.least = [np.array(turns, np.int32)]
        while 2 << len(self.least) - 1 <= len(text):
            half, row = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    def at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from ``a`` and ``b`` on, for arrays of different positions."""
        first, last = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            row = self.least[k]
            out[here] = np.minimum(row[first[here] + 1], row[last[here] + 1 - (1 << int(k))])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """For each position, the next one with a smaller rank; the length of the list if there is none."""
    following, waiting = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            following[waiting.pop()] = i
        waiting.append(i)
    return following


def runs(text: list[int]) -> np.ndarray:
    """All runs of a sequence of positive integers: rows of start, length and period, by start, then period."""
    n = len(text)
    right = Extensions(text)
    rank = right.rank[:n]
    start = np.tile(np.arange(n), 2)
    period = np.concatenate([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())]) - start
    fits = start + period < n  # a root that the text's end cuts off repeats nothing
    start, period = start[fits], period[fits]
    after = period + right.at(start, start + period)
    del right
    # In the reversed text, the word before position i stands at n - i.
    left = Extensions(text[::-1]).at(n - start, n - start - period)
    length = left + after
    found = np.stack([start - left, period, length], axis=1)[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def runs_of_words(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text: start, length and period in words, by start, then period."""
    found = []
    for a, b in repetitive_stretches(words):
        seen: dict[bytes, int] = {}
        part = runs([seen.setdefault(w, len(seen) + 1) for w in words[a:b]])
        part[:, 0] += a
        found += map(tuple, part.tolist())
    return found


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The text without the words that follow the first period of a run, one space between words."""
    if found:
        inside = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            inside[start + period] += 1
            inside[start + length] -= 1
        words = [word for word, depth in zip(words, np.cumsum(inside).tolist()) if not depth]
    return b" ".join(words)


RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs and its text without their repetitions.

    Words are separated by ASCII white space. ``runs`` is in order of start, then period. A null text counts as empty and
    gives no runs and an empty text; repeated rows are treated each on their own; extra columns are not read.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("text", pa.string())])

    def search(batches):
        out = Output(schema)
        for doc_id, text in rows(batches):
            words = text.split()
            found = runs_of_words(words)
            short = collapse(words, found)
            out.add((doc_id, len(words), found, short), len(short))
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(search, RUNS)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (ties: the first, then the shortest period), and digests.

    ``exponent_milli`` is how often the period fits into the longest run, in thousandths. ``runs_sha256`` covers all runs as
    lines of ``start,length,period``; ``collapsed_sha256`` covers the text without repetitions.
    """
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_r"), lines.alias("_lines"), "text").select(
        "doc_id", "n_runs", (-F.col("_r.start")).alias("start"), F.col("_r.length").alias("length"),
        (-F.col("_r.period")).alias("period"),
        F.floor(1000 * F.col("_r.length") / -F.col("_r.period")).cast("long").alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
