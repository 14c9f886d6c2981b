"""Judge text quality by plain counts and by distance from language references.

Every document gets two histograms: of character classes and of common words.  The Jensen-Shannon
distance of each to the reference of its language tells prose from tables of symbols, shouting and
word salad.  The references are counted over all documents of each language; where there is too
little text for one, common words are not judged.  Short documents are judged by counts alone,
since their histograms say little.  All of it is built from Spark's own functions; only word counts
are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
CAPITALS = "[A-Z]"
SYMBOLS = "[#*$%&|<>]"
NOT_LETTERS = r"[!-@\[-`{-~]"

# Shares of small letters, capitals, digits with punctuation, and symbols among the characters of
# words in ordinary prose; a text may be close to one of these or to its own language's reference.
CHARACTER_SHARES = ((0.930, 0.030, 0.039, 0.001), (0.905, 0.055, 0.039, 0.001),
                    (0.925, 0.030, 0.044, 0.001))

# A reference has up to so many common words, each with at least this share of all words; the rest
# is one more bin.
N_COMMON = 8
LEAST_SHARE = 0.005


def _doubles(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance (0 to 1) between two arrays of shares of one length."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total, F.lit(0.0)) / 2)


# Up to so many different repeated windows, each window is looked up in their list; beyond, all
# windows are sorted with their places. Both give the same places.
FEW_REPEATS = 64


def _with_places(df: DataFrame) -> DataFrame:
    """Adds ``places`` of the windows that occur at least twice, in order; ``again`` lists the
    hashes of those windows once each."""
    few = F.size("again") <= FEW_REPEATS
    pairs = F.when(~few, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda a, i: F.coalesce(a["h"] == F.get("pairs", i)["h"], F.lit(False))
    listed = F.filter(
        F.transform("windows", lambda h, i: F.when(F.array_contains("again", h), i)),
        lambda i: i.isNotNull())
    ordered = F.sort_array(F.transform(
        F.filter("pairs", lambda w, i: same(w, i + 1) | same(w, i - 1)), lambda w: w["i"]))
    return df.withColumn("pairs", pairs).withColumn(
        "places", F.when(F.size("again") == 0, F.array().cast("array<int>"))
        .when(few, listed).otherwise(ordered))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _character_counts(text: Column) -> dict[str, Column]:
    return {"n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_capitals": F.regexp_count(text, F.lit(CAPITALS)),
            "n_not_letters": F.regexp_count(text, F.lit(NOT_LETTERS))}


def _class_shares() -> Column:
    """Shares of the four character classes, from the counts."""
    counts = (F.col("word_chars") - F.col("n_not_letters") - F.col("n_capitals"),
              F.col("n_capitals"), F.col("n_not_letters") - F.col("n_symbols"), F.col("n_symbols"))
    return F.array(*[F.greatest(n, F.lit(0)) / F.greatest(F.col("word_chars"), F.lit(1))
                     for n in counts])


def language_references(docs: DataFrame, min_words: int = 10_000) -> DataFrame:
    """lang, class_shares, common (words) and common_shares (theirs and the rest's).

    One row for each value of lang whose documents have ``min_words`` words or more together.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # The median document is prose even where many others are tables or shouting.
    medians = F.array(*[F.percentile_approx(F.col("classes")[k], 0.5) for k in range(4)])
    totals = (known.select("lang", _words(F.col("text")).alias("words"),
                           *[c.alias(n) for n, c in _character_counts(F.col("text")).items()])
              .withColumn("word_chars", F.length(F.array_join("words", "")))
              .where("word_chars > 0")
              .select("lang", F.size("words").alias("n"), _class_shares().alias("classes"))
              .groupBy("lang").agg(F.sum("n").alias("total"), medians.alias("medians"))
              .where(F.col("total") >= min_words))
    sum_of = F.aggregate("medians", F.lit(0.0), lambda s, x: s + x)
    totals = totals.select("lang", "total", F.transform(
        "medians", lambda x: x / sum_of).alias("class_shares"))
    counts = (known.select("lang", F.explode(_words(F.lower("text"))).alias("word"))
              .groupBy("lang", "word").count())
    share = F.col("count") / F.col("total")
    common = (counts.join(F.broadcast(totals), "lang")
              .where((share >= LEAST_SHARE) & F.col("word").rlike(r"\p{L}"))
              .groupBy("lang").agg(
                  F.first("class_shares").alias("class_shares"),
                  F.slice(F.sort_array(F.collect_list(F.struct(share.alias("share"), "word")),
                                       asc=False), 1, N_COMMON).alias("top")))
    rest = 1 - F.aggregate("top", F.lit(0.0), lambda s, x: s + x["share"])
    return common.select("lang", "class_shares", F.col("top.word").alias("common"),
                         F.concat(F.col("top.share"), F.array(rest)).alias("common_shares"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text; a null text has no words and zero counts.

    Returns doc_id, n_words, word_chars, n_symbols, n_capitals, n_not_letters (ASCII digits,
    punctuation and symbols), n_dup_lines, n_repeat_words and n_common: how often each word of the
    column ``common`` occurs.  class_shares and common_shares pass through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    reference = ("common", "class_shares", "common_shares")
    split = docs.select("doc_id", text.alias("text"), *reference).select(
        "doc_id", "text", *reference, _words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"))
    n = F.size("words")
    hashed = split.select(
        "doc_id", "lines", *reference, n.alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        *[c.alias(name) for name, c in _character_counts(F.col("text")).items()],
        F.filter(_words(F.lower("text")), lambda w: F.array_contains("common", w)).alias("found"),
        F.slice(F.transform("words", lambda w, i: F.xxhash64(
            w, F.get("words", i + 1), F.get("words", i + 2))), 1, F.greatest(n - 2, F.lit(0))
                ).alias("windows"))
    ordered = hashed.withColumn("ordered", F.sort_array("windows"))
    again = ordered.withColumn("again", F.array_distinct(F.filter(
        "ordered", lambda h, i: F.coalesce(h == F.get("ordered", i + 1), F.lit(False)))))
    repeated = _with_places(again)
    covered = F.aggregate(
        F.transform("places", lambda p, j: F.least(
            F.lit(3), F.coalesce(F.get("places", j + 1) - p, F.lit(3)))),
        F.lit(0), lambda s, x: s + x)
    return repeated.select(
        "doc_id", *[F.col(c).cast("bigint").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_capitals", "n_not_letters")],
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.transform("common", lambda w: F.size("found") - F.size(F.array_remove("found", w))
                    ).alias("n_common"), "class_shares", "common_shares")


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  min_histogram_words: int = 100, max_character_distance: float = 0.2,
                  max_word_distance: float = 0.27) -> DataFrame:
    """The statistics with base_failed, both distances and ``kept``.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of the words
    inside repeated 3-word windows.  Texts of ``min_histogram_words`` words or more are also
    rejected when their characters or common words are too far from those of their language, as
    ``lang`` names it.  word_distance is null where the language has no reference.  Null and empty
    texts fail; repeated rows are judged each; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", "lang")
    stats = text_statistics(docs.join(F.broadcast(language_references(docs)), "lang", "left"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    others = F.col("n_words") - F.aggregate("n_common", F.lit(0), lambda s, n: s + n)
    shares = F.concat(F.transform("n_common", lambda n: n / words), F.array(others / words))
    judged = stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < min_words)
         | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
         ).alias("base_failed"),
        _class_shares().alias("classes"), "class_shares",
        F.when(F.col("common_shares").isNotNull(), jensen_shannon(shares, F.col("common_shares"))
               ).alias("word_distance"))
    character_distance = F.least(*[jensen_shannon(F.col("classes"), s) for s in (
        F.coalesce("class_shares", _doubles(CHARACTER_SHARES[0])),
        *map(_doubles, CHARACTER_SHARES))])
    judged = judged.withColumn("character_distance", character_distance).drop(
        "classes", "class_shares")
    far = ((F.col("n_words") >= min_histogram_words)
           & ((F.col("character_distance") > max_character_distance)
              | F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False))))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)
