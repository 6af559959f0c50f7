"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, table_dir) and returns a DataFrame; what it returns is
written as Parquet and read back as the next stage's documents. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagfleet.llm import mixing, packing, quality, secrets, simhash
from tagfleet.llm.queries import MIX_WEIGHTS, training_labels
from tagfleet.session import read_table, remove_written, scratch_dir

# Texts go to Python workers in batches of this size, which bounds the workers' memory.
BATCH_BYTES = "8m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def keep_good_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    _bound_batches(spark)
    model = quality.fit_quality_model(docs, training_labels(spark, table_dir))
    return quality.score_quality(docs, model).filter("predicted = 1").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    _bound_batches(spark)
    return simhash.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their weights."""
    return mixing.mix_documents(docs, MIX_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of 2048 tokens."""
    _bound_batches(spark)
    return packing.pack(packing.token_pieces(docs, packing.ranks_path()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents table. What they write lies in the checkpoint folder;
    only the last stage's output stays there."""
    docs = read_table(spark, table_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    batch_bytes = spark.conf.get(BATCH_SETTING)
    written = None
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = os.path.join(folder, str(number))
            stage(spark, docs, table_dir).write.parquet(path)
            docs = spark.read.parquet(path)
            if written:
                remove_written(spark, written)
            written = path
    finally:
        spark.conf.set(BATCH_SETTING, batch_bytes)
    return docs
