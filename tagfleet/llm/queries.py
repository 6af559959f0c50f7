"""Jobs over a folder of corpus tables, each with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfleet.llm import clustering, code_search, language_model, licenses, minhash, mixing, packing, quality, rules, secrets, simhash, web_text
from tagfleet.session import materialize, read_table


def _remainder(n: int, id_col: str = "doc_id"):
    """crc32 of the id as text, modulo n: a fixed split that does not depend on the rows."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n


def training_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The two thirds of the labels that may be learned from."""
    return read_table(spark, table_dir, "labels").filter(_remainder(3) != 1)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, training_labels(spark, table_dir)))
    return scored.select("doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


MIX_WEIGHTS = [3.0, 1.0, 2.0]


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    return mixing.mix_sizes(read_table(spark, table_dir, "documents"), MIX_WEIGHTS)


def rule_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, table_dir, "labels").filter("quality = 1 and toxic = 0")
    judged = rules.apply_rules(docs, rules.learn_log_ratios(docs, trusted))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, table_dir, "documents"))


def secret_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the certain ones, all spans."""
    found = secrets.find_secrets(read_table(spark, table_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    certain = secrets.span_text(F.filter("spans", lambda s: ~s["weak"]))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(certain, 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 2048 tokens."""
    docs = read_table(spark, table_dir, "documents")
    return packing.pack(packing.token_pieces(docs, packing.ranks_path()))


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, language_model.fit_language_model(docs.filter(_remainder(10) != 0)))
    return scored.withColumn("held_out", F.coalesce(_remainder(10) == 0, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = web_text.extract_text(read_table(spark, table_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten nearest sign codes of every fiftieth embedding, among all embeddings."""
    codes = materialize(code_search.sign_codes(read_table(spark, table_dir, "embeddings"), "vec_id", "embedding"))
    return code_search.nearest_codes(codes, codes.filter("id % 50 = 0"), k=10)


def license_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return licenses.find_licenses(read_table(spark, table_dir, "documents"))


EMBEDDING_SIZE = 64


def embedding_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster of every embedding after three rounds from 16 of them."""
    points = clustering.grid_points(read_table(spark, table_dir, "embeddings"), "vec_id", "embedding", EMBEDDING_SIZE)
    found = clustering.cluster_points(points, clustering.seeded_centroids(points, k=16), rounds=3)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return minhash.near_duplicates(read_table(spark, table_dir, "documents"), size=3, percent=85)
