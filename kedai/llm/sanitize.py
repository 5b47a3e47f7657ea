"""Find personal data and the terms that give it away, with built-in SQL functions only.

E-mail addresses, IP addresses, payment cards and telephone numbers are found by their form. Removing them is not
enough when the words beside them point to the same person or account: a term that turns up beside one value, and
hardly anywhere else, discloses it. Over the whole corpus, a term's disclosure is the information it gives about a
value as a share of the value's own: ``log(p(value | term) / p(value)) / -log(p(value))``. Terms at or above a
threshold are marked wherever they occur, unless they may stand beside the value by chance. In the sanitized text a
value, and a term that gives one away entirely, is replaced by its kind; other marked terms are generalised to their
first letter.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.session import materialize

#: Patterns by kind, in the order of the results. Each starts only where the longest match can start and never gives
#: back what it has taken, so long runs of letters or digits take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that can be terms: letters and digits without what surrounds them, at least two and not only digits.
WORD = r"(?<![\p{L}\p{M}\p{N}])(?=\p{N}*+\p{L})[\p{L}\p{M}\p{N}]{2,}+"
#: Characters on either side of a value whose words count as beside it.
CONTEXT = 60
#: Matches of one text that are worked on together.
_BLOCK = 200
_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _blocks(items: Column) -> Column:
    """A non-empty array in parts of ``_BLOCK`` items."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _BLOCK).cast("int")),
                       lambda i: F.slice(items, i * _BLOCK + 1, _BLOCK))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed a single time, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches as an array of kind, start, end (code points, exclusive) and value.

    A match starts where the gaps and matches before it end. These lengths are added up by blocks, since an array that
    grows match by match is copied each time.
    """
    regexp = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regexp, F.lit(0)).alias("hit"))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span.cast(_SPAN))).alias("found"))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda total, pair: total + F.length(pair["gap"]) + F.length(pair["hit"]))

    def located(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda upto, block: F.concat(
            upto, F.array(F.element_at(upto, -1) + length(block))))
        # The last start is the end of the last match and has no block.
        return F.flatten(F.zip_with(blocks, starts, lambda block, at: F.coalesce(F.aggregate(
            block, F.struct(at.alias("at"), none.alias("found")), add, lambda done: done["found"]), none)))

    found = _once(F.filter(pairs, lambda p: p["hit"].isNotNull()), lambda hits: _once(_blocks(hits), located))
    return F.when(F.regexp_like(text, regexp), found).otherwise(none)


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.try_to_number(d, F.lit("9")).cast("int") * 2).otherwise(F.try_to_number(d, F.lit("9")).cast("int")))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(F.when(d > 9, d - 9).otherwise(d), F.lit(0)))
    parts = F.transform(F.split(span["value"], r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return (F.when(span["kind"] == "email", True)
            .when(span["kind"] == "ip", F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255")))
            .when(span["kind"] == "card", F.length(digits).between(16, 19) & (luhn % 10 == 0))
            .otherwise(F.length(digits).between(8, 15)))


def personal_data(text: Column) -> Column:
    """Personal data in a text by form: spans by kind, then start. Matches per kind do not overlap."""
    return F.filter(F.concat(*(matches(text, pattern, kind) for kind, pattern in PATTERNS.items())), _valid)


def words_of(text: Column) -> Column:
    """The different words of a text that can be terms, as they are spelled."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def disclosing_terms(found: DataFrame, docs: DataFrame, threshold: float, chance: float) -> DataFrame:
    """``term`` (in lower case) and ``disclosure`` of the words beside values in ``found`` that disclose them.

    A term counts if an address spells it, or if it is in more of the value's surroundings than chance would put there:
    the expected number of such pairs in the whole corpus is at most ``chance``. Copies of one passage count once.
    """
    beside = found.select("doc_id", F.explode("sides").alias("side")).select(
        "doc_id", "side.value", F.xxhash64("side.text").alias("passage"),
        F.explode(F.array_distinct(F.transform(words_of(F.col("side.text")), F.lower))).alias("term"))
    beside = materialize(beside, "words-beside-values")
    together = materialize(beside.groupBy("value", "term").agg(
        F.count_distinct("passage").alias("passages"), F.count_distinct("doc_id").alias("both")), "terms-beside-values")
    words = docs.select(F.explode(F.array_distinct(F.transform(words_of(F.col("text")), F.lower))).alias("term"))
    terms = words.groupBy("term").agg(F.count("*").alias("having"))
    values = found.select("doc_id", F.explode("spans.value").alias("value")).distinct().groupBy("value").agg(
        F.count("*").alias("with_value"))
    rows = F.broadcast(docs.agg(F.count("*").alias("rows")))
    pairs = F.broadcast(together.agg(F.count("*").alias("pairs")))
    rate = F.col("with_value") / F.col("rows")
    given = F.least(F.lit(1.0), F.col("both") / F.col("having"))
    # Chernoff's bound for a Poisson number of surroundings that have the term.
    expected = F.col("with_value") * F.col("having") / F.col("rows")
    by_chance = F.col("passages") * (1 + F.log(expected / F.col("passages"))) - expected
    unlikely = (F.col("passages") > expected) & (by_chance + F.log("pairs") <= F.log(F.lit(chance)))
    spelled = F.array_contains(F.transform(words_of(F.split_part("value", F.lit("@"), F.lit(1))), F.lower), F.col("term"))
    return materialize(together.join(terms, "term").join(values, "value").join(rows).join(pairs)
                         .withColumn("disclosure", F.log(given / rate) / -F.log(rate))
                         .where((F.col("disclosure") >= threshold) & (unlikely | spelled))
                       .groupBy("term").agg(F.max("disclosure").alias("disclosure")), "disclosing-terms")


def disclosing_words(texts: DataFrame, strong: DataFrame) -> DataFrame:
    """``key`` and ``own``: the words of each text in ``texts`` (``key``, ``text``) that are terms in ``strong``, as they
    are spelled there, with their disclosure. Texts without such words have no row."""
    spelled = texts.select("key", F.explode(words_of(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    # Few texts have such words. As a written table of known size they are sent to the texts, unless they are many.
    return materialize(spelled.join(strong, "term").groupBy("key").agg(
        F.collect_set(F.struct("word", "disclosure")).alias("own")), "disclosing-words")


def places(text: Column, own: Column) -> Column:
    """All places in a text of its disclosing words: start, end and disclosure."""
    letter = r"[\p{L}\p{M}\p{N}]"
    any_of = F.concat(F.lit(f"(?<!{letter})(?:"), F.array_join(own["word"], "|"), F.lit(f")(?!{letter})"))
    return F.transform(matches(text, any_of, "term"), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"),
        F.element_at(F.map_from_entries(own), t["value"]).alias("disclosure")))


def sanitize(docs: DataFrame, threshold: float = 0.8, chance: float = 0.05) -> DataFrame:
    """``doc_id``, ``spans`` (personal data: kind, start, end, value), ``terms`` (start, end, disclosure) and
    ``sanitized_text`` of every text.

    Terms are marked in all texts, also in those without the value that they disclose, but not within personal data. A
    null text counts as empty. Repeated rows each get their row; other columns are not read, and an empty table gives no
    rows.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    found = texts.select("*", personal_data(F.col("text")).alias("spans"))

    def sides(span: Column) -> Column:
        first = F.greatest(F.lit(0), span["start"] - CONTEXT)
        before = F.substring(F.col("text"), first + 1, span["start"] - first)
        after = F.substring(F.col("text"), span["end"] + 1, F.lit(CONTEXT))
        # Words that may be cut off at the far ends are left out.
        return F.array(
            F.struct(span["value"].alias("value"), F.when(first > 0, F.regexp_replace(
                before, r"^[\p{L}\p{M}\p{N}]++", "")).otherwise(before).alias("text")),
            F.struct(span["value"].alias("value"), F.when(F.length(after) == CONTEXT, F.regexp_replace(
                after, r"(?<![\p{L}\p{M}\p{N}])[\p{L}\p{M}\p{N}]++$", "")).otherwise(after).alias("text")))

    found = materialize(found.withColumn("sides", F.flatten(F.transform("spans", sides))), "personal-data")
    own = disclosing_words(found, disclosing_terms(found, docs, threshold, chance))
    outside = F.filter(places(F.col("text"), F.col("own")), lambda t: ~F.exists(
        "spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    none = F.array().cast("array<struct<start:int,end:int,disclosure:double>>")
    return found.join(own, "key", "left").select(
        "doc_id", "text", "spans", F.when(F.col("own").isNotNull(), outside).otherwise(none).alias("terms")).select(
        "doc_id", "spans", "terms", sanitized_text(F.col("text"), F.col("spans"), F.col("terms")).alias("sanitized_text"))


def sanitized_text(text: Column, spans: Column, terms: Column) -> Column:
    """The text without its personal data, and with disclosing terms removed or generalised.

    Of values that overlap each leaves its kind, unless it lies within an earlier one. The text is put together by
    blocks of edits, since finding a place takes as long as the string before it.
    """
    full = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                 F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("by")))
    part = F.transform(terms, lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.when(t["disclosure"] >= 1, F.lit("<term>")).otherwise(
            F.concat(F.substring(text, t["start"] + 1, F.lit(1)), F.lit("."))).alias("by")))

    def rewrite(done: Column, block: Column) -> Column:
        upto = F.greatest(done["at"], F.array_max(block["end"]))

        def add(own: Column, edit: Column, stretch: Column) -> Column:
            kept = F.substring(stretch, own["at"] - done["at"] + 1, F.greatest(F.lit(0), edit["start"] - own["at"]))
            return F.when(edit["end"] <= own["at"], own).otherwise(F.struct(
                edit["end"].alias("at"), F.concat(own["out"], kept, edit["by"]).alias("out")))

        written = _once(F.substring(text, done["at"] + 1, upto - done["at"]), lambda stretch: F.aggregate(
            block, F.struct(done["at"].alias("at"), F.lit("").alias("out")), lambda own, edit: add(own, edit, stretch),
            lambda own: own["out"]))
        return F.struct(upto.alias("at"), F.concat(done["parts"], F.array(written)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rewritten = _once(F.array_sort(F.concat(full, part)), lambda edits: F.aggregate(
        _blocks(edits), start, rewrite,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))))
    return F.when(F.size(spans) + F.size(terms) > 0, rewritten).otherwise(text)


def personal_data_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms in all documents: counts by kind, the spans as text, and what is left of the
    document without them."""
    found = sanitize(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    base = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    terms = F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, terms), ",").alias("spans"), "sanitized_text")
