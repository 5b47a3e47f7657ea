"""Operators for training corpora against brute force, exact round trips and held-out accuracy, on made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kedai.llm import (decontamination, exact_dedup, importance, languages, near_duplicates, packing, recounting, sanitize,
                       sharding, token_files)
from kedai.llm.encoding import TokenEncoder, encoded

SCHEMA = "doc_id long, text string, lang string, kept string, length string"  # the last two clash with results
ODD = [None, "", "   ", "a", "\t\n x\x0b ", "naïve café 12.5%", "it's <|endoftext|> a  b", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [" ".join(words(i, 20 + 37 * i)) for i in range(30)]
    return ODD + base + base[:5] + ["  " + base[7].replace(" ", "\n")]


def ids_of(definition, text):
    return [*Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_equal_those_of_the_whole_text(definition, texts):
    own = TokenEncoder(definition, most=50)
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids_of(definition, text)[:-1]


def test_texts_encoded_together_have_the_ids_of_each(definition, texts):
    rng, own, whole = random.Random(8), TokenEncoder(definition, most=300), Tokenizer.from_str(definition)
    parts = [" ", " ", "\n", "\t", "\xa0", "a", "b", "é", "1", ".", ",", "'s", "\x01", "<|endoftext|>", "½"]
    mixed = texts + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)]
    for text, ids in zip(mixed, own.encode_all(pa.array(["left out", *mixed])[1:]), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_known_words_are_not_split_again_for_their_punctuation(definition):
    split = []

    class Watched(TokenEncoder):
        def __missing__(self, piece):
            split.append(piece)
            return super().__missing__(piece)

    own = Watched(definition)
    list(own.encode_all(pa.array(["one two é three . , !"])))
    assert all(own[mark] for mark in ",.!")
    split.clear()
    text = " two, three. é!"
    assert [ids.tolist() for ids in own.encode_all(pa.array([text]))] == [ids_of(definition, text)[:-1]] and not split


def test_packing_places_every_id_once_without_padding(spark, definition, texts):
    rows = packing.pack_documents(frame(spark, texts), capacity=64).collect()
    docs, sequences = {}, {}
    for r in rows:
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(own) == r["length"] > 0
        docs.setdefault(r["doc_id"], {})[r["start"]] = own
        sequences.setdefault(r["sequence_id"], {})[r["offset"]] = (len(own), r["sequence_length"])
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in docs.items()} == {
        i: ids_of(definition, t) for i, t in enumerate(texts)}
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += pieces[offset][0]
        assert at == pieces[0][1] <= 64 and at & (at - 1) == 0


def test_closest_fill_is_the_best_subset():
    for seed in range(60):
        rng = random.Random(seed)
        lengths = [rng.randint(1, 30) for _ in range(8)]
        room = rng.randint(1, 90)
        best = max(s for k in range(9) for c in itertools.combinations(lengths, k) if (s := sum(c)) <= room)
        plan = packing.closest_fill(Counter(lengths), room)
        assert sum(n * c for n, c in plan.items()) == best and not plan - Counter(lengths)


def test_token_files_give_back_all_ids_in_order(spark, definition, texts, tmp_path):
    token_files.write_token_files(frame(spark, texts), str(tmp_path / "t"))
    start = 0
    for i, r in enumerate(token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()):
        own = ids_of(definition, texts[i])
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (i, start, len(own))
        assert np.frombuffer(r["ids"], "<u4").tolist() == own
        start += len(own)


def test_code_lengths_keep_the_limit_and_fill_the_code():
    lengths = token_files.code_lengths(np.array([1 << i for i in range(30)]), 8)
    assert lengths.max() == 8 and (2.0 ** -lengths).sum() == 1


def test_recount_equals_a_full_count(spark, definition, texts):
    own, rng = TokenEncoder(definition), random.Random(3)
    for text in [t or "" for t in texts] * 3:
        tree, limit = recounting.TokenTree(text, own, leaf=24), len(text)
        while limit > 0 and rng.random() < 0.9:
            start = rng.randint(max(0, limit - 200), limit)
            new = rng.choice(["", " ", "  ", "x", " new words ", "\n"])
            tree.replace(start, limit, new)
            text, limit = text[:start] + new + text[limit:], start - rng.randint(0, 60)
        assert "".join(tree.leaves) == text and tree.chars[1] == len(text)
        assert tree.recount() == len(own.encode(text)) // 4
    edits = [(0, "one two three", [(4, 7, "2"), (0, 5, "1")]), (1, None, None), (2, "abc", [(9, 12, "d")])]
    rows = recounting.recount_tokens(spark.createDataFrame(
        edits, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")).orderBy("doc_id").collect()
    assert [r["tokens"] for r in rows] == [len(ids_of(definition, t)) - 1 for t in ("12 three", "", "abcd")]


def test_stored_trees_save_encoding(spark, definition, texts):
    own = TokenEncoder(definition)
    for text in map(lambda t: t or "", texts):
        first = recounting.TokenTree(text, own, leaf=24)
        again = recounting.TokenTree(text, own, 24, first.chars, first.tokens)
        assert (again.leaves[:len(first.leaves)], again.encoded, first.encoded) == (first.leaves, 0, len(text))
    schema = "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>"
    edits = [(i, t, [(0, min(3, len(t or "")), "new")]) for i, t in enumerate(texts)]
    trees = recounting.recount_tokens(spark.createDataFrame(edits, schema)).select("doc_id", "char_sums", "token_sums")
    left = ["new" + (t or "")[3:] for t in texts]
    more = spark.createDataFrame([(i, t, [(len(t), len(t), " end.")]) for i, t in enumerate(left)] + [(-1, "no tree", None)], schema)
    rows = recounting.recount_tokens(more.join(trees, "doc_id", "left")).collect()
    want = {-1: "no tree"} | {i: t + " end." for i, t in enumerate(left)}
    assert {r["doc_id"]: r["tokens"] for r in rows} == {i: len(ids_of(definition, t)) - 1 for i, t in want.items()}


def test_exact_copies_match_a_dictionary(spark, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    rows = exact_dedup.exact_copies(frame(spark, texts), most_slots=1 << 8).collect()
    assert len(rows) == len(texts)
    for r in rows:
        bare = re.sub("[\x20\x09-\x0D]", "", texts[r["doc_id"]] or "")
        keep = min(groups[bare])[1]
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (
            keep, len(groups[bare]), keep == r["doc_id"], hashlib.sha256(bare.encode()).hexdigest())


def test_copies_are_dropped_by_row(spark):
    rows = [(1, "a b"), (2, "ab"), (2, "own text"), (3, "twice"), (3, "twice"), (3, "twi ce"), (None, "ab"), (4, None), (4, None)]
    left = exact_dedup.without_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([(1, "a b"), (2, "own text"), (3, "twi ce"), (None, "ab"), (4, None)])


def test_similar_documents_match_all_pairs(spark):
    rng, texts = random.Random(5), list(ODD)
    for family in range(6):
        base = words(family, 60)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other", *words(rng.random(), 1)])
            texts.append(" ".join(copy).title() if rng.random() < 0.2 else " ".join(copy))
    sets = []
    for t in texts:
        own = (t or "").lower().split()
        sets.append({tuple(own[i:i + 3]) for i in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} if own else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    for slots in (1 << 20, 1 << 7):
        rows = near_duplicates.similar_documents(frame(spark, texts), words=3, percent=80, slots=slots).collect()
        assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows} == {
            (i, len(s), group[i]) for i, s in enumerate(sets)}


def test_only_prefixes_of_ngram_sets_are_shuffled(spark, monkeypatch):
    """However few the counters are, a document's first ``n - required + 4`` n-grams are all that is written for the join."""
    written = {}

    def materialize(df, purpose):
        written[purpose] = write(df, purpose)
        return written[purpose]

    write = near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", materialize)
    texts = [" ".join(words(i, 202)) for i in range(20)]
    near_duplicates.similar_documents(frame(spark, texts + texts[:2]), words=3, percent=90, slots=8).collect()
    assert {r["size"] for r in written["ngram-profiles"].select(F.size("grams").alias("size")).collect()} == {20 + 4}


def test_texts_are_encoded_a_megabyte_at_a_time():
    sizes = []

    class Encoder:
        def encode_all(self, texts):
            sizes.append(sum(map(len, texts.to_pylist())))
            return [np.empty(0, "<u4")] * len(texts)

    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(["word " * 20_000] * 40)], ["doc_id", "text"])
    assert [doc_id for doc_id, _ in encoded(iter([batch]), Encoder())] == list(range(40))
    assert max(sizes) <= 1 << 20


def test_distant_copies_of_one_text_make_no_rows_for_each_two_of_them(spark, monkeypatch):
    base, texts, seen = words(1, 150), [], []
    for i in range(40):  # three changed words each: too many for a link
        copy = list(base)
        for at in (10 + i, 55 + i, 100 + i):
            copy[at] = f"changed{i}x{at}"
        texts.append(" ".join(copy))
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda prefixes, *more: seen.append(prefixes) or links(prefixes, *more))
    rows = near_duplicates.similar_documents(frame(spark, texts), words=3, percent=90).collect()
    assert all(r["component_id"] == r["doc_id"] for r in rows)
    row = F.struct("doc", "n", "place", "before", "level", "matches")
    x, y = (seen[0].select("gram", row.alias(side)) for side in "xy")
    met = x.join(y, "gram").where("x.doc < y.doc")
    assert met.count() > 1000 and met.where(near_duplicates._may_match(90)).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    a, b, c = (" ".join(words(i, 80)) for i in (1, 2, 3))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " more"), (3, "short text"), (3, None), (None, a), (4, b + " end")]
    left = near_duplicates.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = Counter(map(tuple, left))
    assert kept.pop((3, c), 0) + kept.pop((3, c + " more"), 0) == 1
    assert kept == Counter([(1, a), (2, b), (3, "short text"), (3, None), (None, a)])


def test_filtered_texts_keep_their_columns_and_namesakes(spark):
    item = " ".join(words(1, 30))
    rows = [(1, "clean " + " ".join(words(2, 30)), 7), (1, item, 8), (None, None, 9), (None, f"x {item}", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    left = decontamination.without_benchmark_passages(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert sorted(r["item_id"] for r in left.collect()) == [7, 9] and left.columns == docs.columns


def test_several_indexes_score_like_one(spark):
    items = [(i, " ".join(words(i % 7, 9) + words(100 + i, 3 + i))) for i in range(40)]
    texts = [" ".join(words(500 + i, 50) + t.split()[i % 3:] + words(600 + i, 50)) for i, t in items]
    benchmark = decontamination.question_and_answer(spark.createDataFrame(items, "item_id long, text string"))
    one, many = ({(r["doc_id"], r["item_id"], round(r["score"], 9), r["first_word"]) for r in decontamination.benchmark_passages(
        frame(spark, texts), benchmark, index_items=n).collect()} for n in (1000, 6))
    assert one == many and len(one) >= 40


def test_passages_equal_those_scored_without_an_index(spark):
    """BM25 of every passage with every item, by the formula."""
    items = [(i, " ".join(words(i, 12)), " ".join(words(50 + i, 6))) for i in range(12)]
    texts = [" ".join(words(900 + i, 70) + (q + " " + a).split()[i % 5:] + words(950 + i, 20)) for i, q, a in items] + [None, "", "x"]
    own = {i: decontamination.split_words(q) + decontamination.split_words(a) for i, q, a in items}
    having, mean = Counter(w for t in own.values() for w in set(t)), sum(map(len, own.values())) / len(own)
    longest = max(32, *map(len, own.values()))

    def weight(word, item):
        times = own[item].count(word)
        return np.log(1 + (len(own) - having[word] + .5) / (having[word] + .5)) * times * 2.2 / (times + 1.2 * (.25 + .75 * len(own[item]) / mean))

    def triples(text):
        return {tuple(text[i:i + 3]) for i in range(len(text) - 2)}

    want = set()
    for doc, text in enumerate(texts):
        text = decontamination.split_words(text)
        for item, question, answer in items:
            full = sum(weight(w, item) for w in set(own[item]))
            for at in range(0, len(text), longest):
                part = text[at:at + 2 * longest]
                shares = [len(triples(t) & triples(part)) / len(triples(t)) for t in map(decontamination.split_words, (question, answer))]
                if sum(weight(w, item) for w in set(own[item]) & set(part)) / full >= 0.6 and min(shares) >= 0.5:
                    want.add((doc, item))
    found = decontamination.benchmark_passages(frame(spark, texts), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) >= 10


def test_numbers_are_no_letters():
    model = languages.LanguageModel(["en"], np.ones((1, languages.BUCKETS)))
    assert [model.predict(t)[0] for t in ("½ ² ① Ⅷ 12", None, "", "x", "é")] == ["und"] * 3 + ["en"] * 2


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    items = [(i, " ".join(words(1000 + i, 20))) for i in range(30)] + [(30, None), (31, "")]
    hidden = {3: 4, 11: 29}
    texts = [" ".join(words(i, 300)) for i in range(20)]
    for doc, item in hidden.items():
        texts[doc] = texts[doc][:700] + " " + items[item][1].upper() + ", " + texts[doc][700:]
    benchmark = decontamination.question_and_answer(spark.createDataFrame(items, "item_id long, text string"))
    rows = decontamination.benchmark_passages(frame(spark, texts + ODD), benchmark).collect()
    assert {r["doc_id"]: r["item_id"] for r in rows} == hidden


def test_importance_sampling_prefers_the_target(spark):
    good = [" ".join(words(i, 80, "abcde")) for i in range(60)]
    bad = [" ".join(words(i, 80, "vwxyz")) for i in range(60)]
    docs = frame(spark, good + bad + [None])
    weights = importance.importance_weights(docs, docs.where("doc_id < 30").select("doc_id"))
    rows = importance.resample(weights, share=0.5).collect()
    chosen = {r["doc_id"] for r in rows if r["selected"]}
    assert len(rows) == 121 and len(chosen) == 61 and chosen >= set(range(60))


@pytest.mark.parametrize("bad", [10, 120])
def test_sampled_number_follows_the_labels(spark, bad):
    rng, common, poor = random.Random(3), words(1, 40, "abcde"), words(2, 40, "vwxyz")
    texts = [" ".join(rng.choices(common if i >= bad else poor, k=80)) for i in range(200)] + [None]
    docs = frame(spark, texts)
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", f"doc_id >= {bad} as good")
    weights = importance.importance_weights(docs, labels.where("good"))
    rows = importance.resample_by_labels(weights, labels).collect()
    assert {r["doc_id"] for r in rows if r["selected"]} == set(range(bad, 200))


def test_shards_are_contiguous_and_balanced(spark, texts):
    rows = sorted(sharding.balanced_shards(frame(spark, texts), 4).collect(), key=lambda r: r["doc_id"])
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    slots = Counter()
    for r in rows:
        assert r["slot"] == slots[r["shard"]]
        slots[r["shard"]] += 1
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_languages_are_predicted_and_mixtures_seen(spark):
    def text(seed, letters):
        return " ".join(words(seed, 60, letters))

    train = [(i, text(i, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(40)]
    model = languages.learn_languages(spark.createDataFrame([*train, (99, None, "aa")], "doc_id long, text string, lang string"))
    texts = [text(500, "abcde"), text(501, "vwxyz"), text(502, "abcde") + " " + text(503, "vwxyz"), None, "", "12 %"]
    rows = languages.identify_languages(frame(spark, texts), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:2]] == ["aa", "zz"] and sorted(rows[2]["languages"]) == ["aa", "zz"]
    assert [(r["lang_pred"], r["score"]) for r in rows[3:]] == [("und", 0.0)] * 3


def test_personal_data_and_disclosing_terms(spark):
    # Made-up addresses and numbers.
    texts = [" ".join(words(i, 40)) for i in range(60)]
    for i in range(5):
        texts[i] += f" number{'abcde'[i]} zanzibar ann@mail.example.com " + " ".join(words(100 + i, 5))
    texts += ["a@b.co_x@c.de 1.2.3.4.5.6.7.8 999.1.1.1 000255.0.0.1", "4539 1488 0343 6467 +1 (017) 555-7713 +12", "7" * 40000, None]
    rows = sanitize.sanitize(frame(spark, texts)).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["value"]) for s in r["spans"]] for r in rows]
    assert spans[60] == [("email", "a@b.co"), ("email", "_x@c.de"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "000255.0.0.1")]
    assert spans[61] == [("card", "4539 1488 0343 6467"), ("phone", "+1 (017) 555-7713")] and spans[62:] == [[], []]
    for i in range(5):
        assert [texts[i][t["start"]:t["end"]] for t in rows[i]["terms"]] == ["zanzibar"]
        assert rows[i]["sanitized_text"] == texts[i].replace("zanzibar", "<term>").replace("ann@mail.example.com", "<email>")
    assert rows[10]["sanitized_text"] == texts[10] and rows[63]["sanitized_text"] == ""
    assert not any(r["terms"] for r in rows[5:])


def luhn(digits):
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def plain_matches(text):
    """Personal data by the plain patterns, each match checked afterwards."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in patterns.items():
        for hit in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", hit[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in hit[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, hit.start(), hit.end()


def test_personal_data_equals_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(6)
    parts = ["a.b+c@x-y.example.org", "@", "a@b", "10.0.0.255", "1.2.3.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+44 (20) 7946-0958", "+1", "é", " ", " ", ".", "-", "7", "00", "x@y.z", "\n"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)] + ["x@y.z 10.0.0.1 é " * 20_000]
    got = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).select(
        "doc_id", sanitize.personal_data(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    for r in got:
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"]] == list(plain_matches(texts[r["doc_id"]] or ""))


def test_sanitized_text_equals_edits_made_one_by_one(spark):
    # All values are made up for the test.
    rng, rows = random.Random(9), [("", [], []), ("plain é text", [], []), ("ab" * 30_000, [("ip", i, i + 1) for i in range(0, 60_000, 3)], [])]
    for _ in range(200):
        text = "".join(rng.choices("abcé \U0001f600", k=rng.randint(1, 900)))
        spans = [(kind, at, min(len(text), at + rng.randint(1, 6))) for kind in ("email", "ip") for at in range(rng.randint(0, 9), len(text), 8)]
        taken = {i for _, start, end in spans for i in range(start, end)}
        rows.append((text, spans, [(i, i + 1, rng.choice([0.9, 1.0])) for i in range(len(text)) if i not in taken and rng.random() < 0.2]))
    frame_ = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                   "id int, text string, spans array<struct<kind:string,start:int,end:int>>, "
                                   "terms array<struct<start:int,end:int,disclosure:double>>")
    got = frame_.select("id", sanitize.sanitized_text(F.col("text"), F.col("spans"), F.col("terms")).alias("out")).collect()
    for r in got:
        text, spans, terms = rows[r["id"]]
        edits = [(s, e, f"<{k}>") for k, s, e in spans] + [(s, e, "<term>" if d >= 1 else text[s] + ".") for s, e, d in terms]
        at, out = 0, []
        for start, end, by in sorted(edits):
            if end > at:
                out += [text[at:max(at, start)], by]
                at = end
        assert r["out"] == "".join(out) + text[at:]


def test_terms_may_touch_punctuation(spark):
    # Made-up names and addresses.
    texts = [" ".join(words(i, 40)) for i in range(60)]
    for i in range(5):
        texts[i] += f". ({'Zoltan' if i % 2 else 'zoltan,'} Wu; wu77): zw@mail.example.com"
    rows = sanitize.sanitize(frame(spark, texts)).orderBy("doc_id").collect()
    for i in range(5):
        assert [texts[i][t["start"]:t["end"]].lower() for t in rows[i]["terms"]] == ["zoltan", "wu", "wu77"]


def test_terms_beside_rare_values(spark):
    # Made-up names and addresses.
    texts = [" ".join(words(i, 40)) for i in range(200)]
    for i in range(2):
        texts[i] += " Zoltan zw@mail.example.com"
    texts[2] += " Yolanda Quix: yolanda.q@mail.example.com"
    rows = sanitize.sanitize(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[texts[i][t["start"]:t["end"]] for t in rows[i]["terms"]] for i in range(4)] == [["Zoltan"], ["Zoltan"], ["Yolanda"], []]


def test_disclosing_terms_are_marked_everywhere(spark):
    # Made-up names and addresses.
    texts = [" ".join(words(i, 40)) for i in range(100)]
    for i in range(5):
        texts[i] = f"(ZOLTAN) {texts[i]} Zoltan zw@mail.example.com"
    texts[50] += " zoltan's zoltans"
    rows = sanitize.sanitize(frame(spark, texts)).orderBy("doc_id").collect()
    marked = [[texts[i][t["start"]:t["end"]] for t in r["terms"]] for i, r in enumerate(rows)]
    assert marked == [["ZOLTAN", "Zoltan"]] * 5 + [[]] * 45 + [["zoltan"]] + [[]] * 49


def test_empty_tables_and_repeated_rows(spark):
    empty = frame(spark, [])
    for job in (packing.pack_documents, exact_dedup.exact_copies, near_duplicates.similar_documents, sanitize.sanitize,
                exact_dedup.without_exact_copies, languages.in_known_languages):
        assert job(empty).isEmpty()
    assert sharding.balanced_shards(empty, 3).isEmpty()
    twice = frame(spark, ["one two three four five six"]).union(frame(spark, ["one two three four five six"]))
    assert near_duplicates.similar_documents(twice).count() == exact_dedup.exact_copies(twice).count() == 2
