"""Periodic runs against trying every period at every word, on made-up texts."""

import hashlib
import random

from kedai.llm import periodic_runs


def every_run(words):
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(5)
    for _ in range(400):
        kinds = rng.choice([1, 2, 3, 8])
        words = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            at, part = rng.randint(0, len(words)), [f"w{rng.randrange(kinds + 2)}" for _ in range(rng.randint(1, 9))]
            words[at:at] = part * rng.randint(3, 7) + part[:rng.randint(0, len(part))]
        yield words


def test_runs_equal_those_found_by_trying_all_periods():
    for words in made_up_texts():
        want = every_run(words)
        assert [tuple(r) for r in periodic_runs.runs_of_words([w.encode() for w in words])] == want
        if words:  # also without leaving out parts that don't repeat
            assert [tuple(r) for r in periodic_runs.runs([int(w[1:]) + 1 for w in words]).tolist()] == want


def test_summary_of_documents(spark):
    texts = [None, "", " \t", "a b c", "x " * 6, "q " + "a\x0bb\n" * 4 + "a", "é ü " * 30_000, "one\xa0two " * 7,
             *(" ".join(w) for w in list(made_up_texts())[:60])]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "a b c", "x", 1), (None, "x " * 6, None, None)]
    got = periodic_runs.run_summary(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[None]["n_runs"] == 1
    for doc_id, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        found = [(0, 60_000, 2)] if doc_id == 6 else every_run(words)
        dropped = {i for s, n, q in found for i in range(s + q, s + n)}
        best = min(found, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in found)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert list(by_id[doc_id])[1:] == [
            len(found), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()]


def test_empty_table(spark):
    assert not periodic_runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).collect()
