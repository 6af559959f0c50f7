"""Quality rules: text statistics and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed pairs of neighbouring tokens are counted, one over a trusted
target and one over the raw corpus. A text's ratio is the mean of log(target / raw) over
its n-grams; texts below a fixed threshold are dropped. Everything is a column expression
over one row at a time, so nothing is shuffled but the n-gram counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagfleet.session import small_side

BUCKETS = 10_000
# A text is kept if its mean log ratio, in nats per n-gram, is at least this.
THRESHOLD = -0.045
# Ids of trusted texts up to this number are sent to all tasks; beyond it texts are shuffled to them.
TRUSTED_BROADCAST_ROWS = 200_000

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """Runs of anything but space and the control characters 9 to 13."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def tokens(text: Column) -> Column:
    """Runs of letters and digits, and runs of symbols, with their case."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))


def neighbours(words_col: str, size: int) -> Column:
    """One struct per word: the word and the ``size - 1`` after it, null past the end."""
    return F.arrays_zip(*[
        (F.slice(words_col, j + 1, F.greatest(F.size(words_col), F.lit(1))) if j else F.col(words_col)).alias(f"w{j}")
        for j in range(size)
    ])


def bucket(gram: Column) -> Column:
    return F.pmod(F.hash(gram), F.lit(BUCKETS))


def learn_log_ratios(docs: DataFrame, trusted: DataFrame, text_col: str = "text", broadcast_rows: int = TRUSTED_BROADCAST_ROWS) -> np.ndarray:
    """log(target / raw) of every bucket, each count smoothed by one.

    The raw counts cover all of ``docs``; the target is all those whose ``doc_id`` is in
    ``trusted``. The result has BUCKETS values whatever the corpus.
    """
    ids = small_side(trusted.select(F.col("doc_id").alias("_trusted")).dropna().distinct(), broadcast_rows)
    marked = docs.select("doc_id", text_col).join(ids, F.col("doc_id") == F.col("_trusted"), "left")
    marked = marked.select(F.col("_trusted").isNotNull().alias("good"), tokens(F.col(text_col)).alias("_tokens"))
    grams = marked.select("good", F.explode(neighbours("_tokens", 2)).alias("gram"))
    counted = grams.groupBy(bucket(F.col("gram")).alias("bucket")).agg(F.count("*").alias("raw"), F.count_if("good").alias("target")).collect()
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for row in counted:
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def repeated_window_words(docs: DataFrame, words_col: str, out: str, size: int = 3) -> DataFrame:
    """Number of words inside windows of ``size`` words that the text holds twice or more.

    Window hashes are sorted together with their positions, packed into one number, so
    equal windows become neighbours and the work stays near linear in the text's length.
    """
    n = F.size(words_col)
    hashed = F.transform(
        F.slice(neighbours(words_col, size), F.lit(1), F.greatest(n - (size - 1), F.lit(0))), lambda window: F.xxhash64(window)
    )
    bits = F.col("_bits")
    shift = lambda name, x: F.call_function(name, x, bits)
    packed = F.sort_array(F.transform("_hashed", lambda x, i: shift("shiftleft", x).bitwiseOR(i.cast("long"))))
    same = lambda x, other: F.coalesce(x.bitwiseXOR(other).between(0, F.col("_mask")), F.lit(False))
    docs = docs.withColumns({"_hashed": hashed, "_bits": F.ceil(F.log2(n + 1)).cast("int")})
    docs = docs.withColumns({
        # Most texts repeat no window; only the others are sorted.
        "_packed": F.when(F.size(F.array_distinct("_hashed")) < F.size("_hashed"), packed).otherwise(F.array().cast("array<bigint>")),
        "_mask": shift("shiftleft", F.lit(1).cast("long")) - 1,
    }).drop("_hashed")
    repeated = F.filter("_packed", lambda x, j: same(x, F.get("_packed", j - 1)) | same(x, F.get("_packed", j + 1)))
    docs = docs.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("_mask")))))
    covered = F.aggregate(
        F.transform("_at", lambda p, j: F.least(F.lit(size).cast("long"), F.coalesce(F.get("_at", j + 1) - p, F.lit(size).cast("long")))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    return docs.withColumn(out, covered).drop("_bits", "_packed", "_mask", "_at")


def apply_rules(docs: DataFrame, log_ratios: np.ndarray, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with text statistics, ``log_ratio``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of their
    words in repeated three-word windows. A null text counts as empty; a text without
    n-grams has ratio 0 and fails by its length. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    table = F.lit(log_ratios)
    out = docs.withColumns({
        "_words": words(F.col(text_col)),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "_lines": lines,
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    total = F.aggregate(neighbours("_tokens", 2), F.lit(0.0), lambda total, gram: total + F.get(table, bucket(gram)))
    out = out.withColumn("_tokens", tokens(F.col(text_col)))
    out = out.withColumn("log_ratio", F.when(F.size("_tokens") > 0, total / F.size("_tokens")).otherwise(0.0)).drop("_tokens")
    out = repeated_window_words(out, "_words", "n_repeat_words").drop("_words", "_lines")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))
