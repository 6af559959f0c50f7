"""The whole corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tagfleet.llm.mixing import word_count

WORDS = [f"{a}{b}" for a in ("stone", "river", "cloud", "amber", "north", "paper") for b in ("way", "field", "light", "house", "mark")]


def test_documents_go_through_all_stages(spark, tmp_path):
    rng = np.random.default_rng(11)
    text = lambda: " ".join(rng.choice(WORDS, 60))
    good = {i: text() for i in range(0, 300)}
    poor = {i: "$$$ ".join(text().split()) for i in range(300, 450)}
    copies = {i: good[i - 1000] for i in range(1000, 1020)}
    good[7] += " password: made4up5for6test"  # no real password
    sources = {i: "abc"[i % 3] for i in range(2000)}
    rows = [(i, t, "en", sources[i], len(t)) for part in (good, poor, copies) for i, t in part.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 300)) for i in (*good, *poor)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    stage = dict(corpus_pipeline.STAGES)
    folder = str(tmp_path)
    kept = stage["quality classifier"](spark, docs, folder)
    assert {r.doc_id for r in kept.collect()} == {*good, *copies}
    alone = stage["near-duplicates"](spark, kept, folder)
    assert {r.doc_id for r in alone.collect()} == {*good}
    clean = stage["secret scans"](spark, alone, folder)
    assert clean.filter("doc_id = 7").first().text == good[7].rsplit(" ", 2)[0] + " [secret]"
    mixed = stage["source mix"](spark, clean, folder)
    sizes = lambda df: df.agg(F.sum(word_count(F.col("text")))).first()[0]
    assert abs(sizes(mixed) / sizes(clean) - 1.5) < 0.02
    assert kept.columns == alone.columns == clean.columns == mixed.columns == docs.columns

    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    packed = corpus_pipeline.run(spark, folder)
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
    taken = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert {r.doc_id: r.n for r in packed.filter("start = 0").groupBy("doc_id").agg(F.count("*").alias("n")).collect()} == taken
    (path,) = {os.path.dirname(f.removeprefix("file:")) for f in packed.inputFiles()}
    assert os.listdir(os.path.dirname(path)) == [os.path.basename(path)]
