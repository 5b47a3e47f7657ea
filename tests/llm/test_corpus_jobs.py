"""The jobs over a folder of tables, on their own result columns, and the whole pipeline, with texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kedai.llm import exact_dedup, languages, packing, sanitize, sharding, token_files

LETTERS = {"aa": "abcdefghij", "zz": "qrstuvwxyz"}
ODD = [None, "", " \t", "½ 12 %", "naïve café", "mail a.b@example.org or 10.0.0.7, card 4111 1111 1111 1111, +44 20 7946 0958"]


def prose(seed, n, lang="aa"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Texts by id: clean ones of two languages, then an exact copy, a near copy and a leaked benchmark item."""
    texts = [prose(i, 120, "zz" if i % 3 == 0 else "aa") for i in range(40)]
    return texts + ["  " + texts[4], texts[5] + " more", prose(90, 60) + " " + prose(77, 25) + " " + prose(91, 60)] + ODD


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "zz" if i < 40 and i % 3 == 0 else "aa") for i, t in enumerate(corpus)],
                          "doc_id long, text string, lang string").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, prose(77, 25)), (2, prose(78, 25)), (3, None)], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def ids(corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in corpus]


def test_packed_pieces_have_the_checksums_of_their_ids(spark, folder, ids):
    rows = packing.packed_corpus(spark, folder).collect()
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    for r in rows:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())


def test_token_files_list_all_documents_in_order(spark, folder, ids):
    start, rows = 0, sorted(token_files.token_file_index(spark, folder).collect())
    for own, r in zip(ids, rows, strict=True):
        assert tuple(r)[1:] == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_personal_data_is_counted_and_located(spark, folder, corpus):
    rows = {r["doc_id"]: r for r in sanitize.personal_data_in_corpus(spark, folder).collect()}
    assert len(rows) == len(corpus)
    last = rows.pop(len(corpus) - 1)
    values = {"email": "a.b@example.org", "ip": "10.0.0.7", "card": "4111 1111 1111 1111", "phone": "+44 20 7946 0958"}
    spans = ",".join(f"{k}:{ODD[-1].index(v)}:{ODD[-1].index(v) + len(v)}" for k, v in values.items())
    assert [last[f"n_{k}"] for k in values] == [1] * 4 and last["spans"].startswith(spans)
    assert last["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert not any(v in last["sanitized_text"] for v in values.values())
    assert {r["base_sha256"] for r in rows.values()} == {hashlib.sha256(b"").hexdigest()}


def test_languages_are_learned_without_the_documents_held_out(spark, folder, corpus):
    rows = languages.languages_of_corpus(spark, folder).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        text = corpus[r["doc_id"]] or ""
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text))
        if r["doc_id"] < 40:
            assert r["lang_pred"] == ("zz" if r["doc_id"] % 3 == 0 else "aa")


def test_shards_follow_the_sizes_before_each_document(spark, folder, corpus):
    rows = sorted(sharding.sharded_corpus(spark, folder).collect(), key=lambda r: r["doc_id"])
    assert [(r["size"], r["text_crc32"]) for r in rows] == [
        (len(t.encode()) + 16, zlib.crc32(t.encode())) for t in (t or "" for t in corpus)]
    assert {r["law"] for r in rows} == {"bytes"} and all(0 <= r["shard"] < 40 for r in rows)


def test_copies_are_grouped_over_the_corpus(spark, folder, corpus):
    rows = {r["doc_id"]: r for r in exact_dedup.copies_in_corpus(spark, folder).collect()}
    bare = [re.sub("[\x20\x09-\x0D]", "", t or "") for t in corpus]
    assert [rows[i]["group_size"] for i in range(len(corpus))] == [bare.count(b) for b in bare]
    assert not rows[4]["kept"] and rows[4]["keep_id"] == 40  # the copy has more white space, so it is the longer one


def test_pipeline_drops_copies_and_leaks_and_keeps_clean_documents(spark, folder, corpus, ids):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert kept - set(range(43, len(corpus))) == set(range(40)) - {4} | {40}
    assert not kept & {43, 44, 45, 46}  # without letters
    for doc in kept:
        assert sum(r["length"] for r in rows if r["doc_id"] == doc) == len(ids[doc])
