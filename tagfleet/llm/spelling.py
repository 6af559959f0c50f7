"""Groups of words that differ by one letter, found over an index of variable-length grams.

A gram is a beginning or an ending of words, so it says where in a word it stands. The
gram dictionary is pruned by frequency: a gram is made longer only while more than ``RARE``
words hold it, so frequent beginnings give way to longer, rarer ones. Every word is then
decomposed into one beginning and one ending that don't overlap, at the cut where the two
inverted lists together are shortest.

One inserted, deleted or replaced letter touches at most one of two grams that don't
overlap; this bound says how many of a word's lists must be merged: all words near it are in
the two lists. Candidates are verified by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagfleet.session import materialize, small_side

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# A form must be this many times as frequent as its variant.
FORM_RATIO = 5
# Grams that so few words hold are not made longer.
RARE = 8
SHORTEST_GRAM = 2
LONGEST_GRAM = 24

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the texts, A-Z lower-cased.

    Repeats give a row each; a null or empty text gives none.
    """
    text = F.translate(F.col(text_col), _UPPER, _UPPER.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its rows, for words of enough letters and rows. Nulls don't count."""
    long_enough = words.filter(F.length("word") >= min_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _gram(side: Column, word: Column, letters: Column) -> Column:
    """The beginning (``<``) or ending (``>``) of a word, marked with its side."""
    return F.concat(side, F.when(side == "<", F.left(word, letters)).otherwise(F.right(word, letters)))


def _decomposed(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``letters`` and its grams: ``head`` and ``tail``, the letters that the dictionary
    keeps at most of its beginning and ending, and ``cut``, those taken of either.

    A word is looked up in lists made for its length: they hold words as long or one longer.
    """
    word, letters = F.col("word"), F.col("letters")
    sized = vocabulary.select("word", F.length("word").alias("letters"))
    places = sized.withColumn("size", F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.least(letters - 1, F.lit(LONGEST_GRAM)))))
    places = places.withColumn("side", F.explode(F.array(F.lit("<"), F.lit(">")))).withColumn("gram", _gram(F.col("side"), word, F.col("size")))
    held = places.groupBy("gram", "letters").agg(F.count("*").alias("words"))
    by_length = held.groupBy(F.col("gram").alias("_gram")).agg(F.sum("words").alias("holders"), F.collect_list(F.struct("letters", "words")).alias("lengths"))
    longer = F.filter("lengths", lambda other: other["letters"] == F.col("own.letters") + 1)
    lists = by_length.select("_gram", "holders", "lengths", F.explode("lengths").alias("own")).select(
        "_gram", "holders", F.col("own.letters").alias("_letters"),
        (F.col("own.words") + F.coalesce(F.get(longer, F.lit(0))["words"], F.lit(0))).alias("listed"),
    )
    found = places.join(small_side(lists), (F.col("gram") == F.col("_gram")) & (letters == F.col("_letters")))
    grams = found.groupBy("word", "letters").agg(F.array_sort(F.collect_list(F.struct("side", "size", "holders", "listed"))).alias("grams"))
    of = lambda side: F.filter("grams", lambda g: g["side"] == side)
    grams = grams.select("word", "letters", of("<").alias("heads"), of(">").alias("tails"))

    def kept(side: str) -> Column:
        frequent = F.size(F.filter(side, lambda g: g["holders"] > RARE))
        return F.least(frequent, F.size(side) - 1) + SHORTEST_GRAM

    grams = grams.withColumn("head", kept("heads")).withColumn("tail", kept("tails"))

    def cut_at(at: Column) -> Column:
        head, tail = F.least(at, F.col("head")), F.least(letters - at, F.col("tail"))
        merged = F.get("heads", head - SHORTEST_GRAM)["listed"] + F.get("tails", tail - SHORTEST_GRAM)["listed"]
        return F.struct(merged.alias("merged"), head.alias("head"), tail.alias("tail"))

    cuts = F.transform(F.sequence(F.lit(SHORTEST_GRAM), F.least(letters - SHORTEST_GRAM, F.lit(LONGEST_GRAM))), cut_at)
    return grams.select("word", "letters", "head", "tail", F.array_min(cuts).alias("cut"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word`` and ``other`` for all words of the column ``word`` that differ by exactly one
    inserted, deleted or replaced letter; each pair once. Words need at least four letters."""
    parts = materialize(_decomposed(vocabulary))
    sides = F.explode(F.array(F.struct(F.lit("<").alias("side"), F.col("cut.head").alias("size")), F.struct(F.lit(">").alias("side"), F.col("cut.tail").alias("size"))))
    looked_up = parts.withColumn("at", sides).select("word", F.col("letters").alias("reader"), _gram(F.col("at.side"), F.col("word"), F.col("at.size")).alias("gram"))
    grams = lambda side, kept: F.transform(F.sequence(F.lit(SHORTEST_GRAM), F.col(kept)), lambda size: _gram(F.lit(side), F.col("word"), size))
    index = parts.select(F.col("word").alias("other"), "letters", F.explode(F.concat(grams("<", "head"), grams(">", "tail"))).alias("gram"))
    index = index.select("other", "gram", F.explode(F.array(F.col("letters"), F.col("letters") - 1)).alias("reader"))
    once = (F.length("other") > F.length("word")) | (F.col("other") > F.col("word"))
    return looked_up.join(index, ["gram", "reader"]).filter(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "other").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends. Every step at
    least multiplies the count, so there are few and no circles; each pass doubles them."""
    known = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = known.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = materialize(known.join(ahead, F.col("root") == F.col("_word"), "left").select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")))
        if moved.filter("moved").isEmpty():
            return moved.select("word", "root")
        known = moved.select("word", "root")


def spelling_variants(vocabulary: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word with its more frequent spelling, if there is one.

    ``vocabulary`` has ``word`` (different, at least four letters) and ``n``. Returned are
    ``word``, ``form`` (the near word of greatest ``n``, the first by code points among several,
    if that is at least ``ratio`` times the word's own; else null), ``root`` (where following
    forms ends; the word itself without one), ``n``, ``n_near`` (near words) and ``form_n``.
    """
    vocabulary = materialize(vocabulary.select("word", "n"))
    pairs = materialize(near_words(vocabulary))
    both = pairs.union(pairs.select("other", "word"))
    counts = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word")))
    near = both.join(counts, "other").groupBy(F.col("word").alias("_word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    joined = vocabulary.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(frequent, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    )
    forms = materialize(joined)
    roots = _roots(forms.filter("form is not null")).withColumnRenamed("word", "_word")
    return forms.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
