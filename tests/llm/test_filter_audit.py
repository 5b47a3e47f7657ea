"""The filter audit against applying all 120 orders one document at a time, on made-up texts."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np

from kedai.llm import filter_audit

DOCS = "doc_id long, text string, source string, failed string, part string"  # the last two clash with own columns


def made_up_documents():
    rng = random.Random(3)
    docs = [(0, None, "a"), (1, "", None), (2, "", "a"), (3, "word\x0b\tword " * 4000, "b"), (4, "É" * 60, "")]
    for i in range(5, 160):
        n = rng.choice([3, 49, 50, 51, 80])
        words = [rng.choice("abcdefghij") + str(rng.randrange(rng.choice([20, 900]))) for _ in range(n)]
        if rng.random() < .3:
            words[0] = rng.choice(["A" * 4, "A" * 30, "#", "a|b"])
        text = " ".join(words) if rng.random() < .7 or i < 10 else docs[rng.randrange(5, i)][1]
        docs.append((i, text, rng.choice(["a", "b", "c", None])))
    return docs


def fails(text, words):
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def one_by_one(docs, good, toxic):
    first, judged = {}, defaultdict(list)
    for doc_id, text, part in docs:
        text = text or ""
        failed = fails(text, re.findall(r"[^\x20\x09-\x0D]+", text)) | {"E": text in first}
        first.setdefault(text, doc_id)
        judged[part or ""].append((doc_id, failed))
    out = {}
    for part, rows in judged.items():
        removals = defaultdict(int)
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [d for d, failed in left if failed[f]]
                earlier = {d for d, _ in rows} - {d for d, _ in left}
                left = [(d, failed) for d, failed in left if not failed[f]]
                removals[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(failed[f] for d, failed in rows if d in earlier),
                    sum(failed[f] and sum(failed.values()) == 1 for _, failed in rows),
                    len(good.intersection(gone)), len(toxic.intersection(gone)), f]
        for key in [k for k in out if k[0] == part]:
            out[key][-1] = removals[out[key][-1]]
    return out


def test_audit_equals_applying_every_order(spark):
    docs = made_up_documents()
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 160, 2)] + [(3, None, 1), (999, 1, 1)]
    got = filter_audit.audit_filters(
        spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = one_by_one(docs, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})
    assert len(got) == len(want) == 4 * 600
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in got} == want


def test_repeated_rows_and_missing_ids_are_no_copies(spark):
    rows = [(1, "same", "a"), (1, "same", "a"), (None, "same", "a"), (2, "same", "a"), (2, "other", "a")]
    judged = filter_audit.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r["doc_id"] or 0, r["failed"] >> 4) for r in judged) == [(0, 0), (1, 0), (1, 0), (2, 0), (2, 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert not filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()


def test_bits_are_counted_by_position():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 1 << 32, n, np.uint32)
        assert filter_audit.position_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]
