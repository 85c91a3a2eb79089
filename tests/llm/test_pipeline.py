"""The corpus pipeline from documents to the mix."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    question = spark.read.parquet(f"{small_dir}/benchmark.parquet").where(F.length("text") > 60).first().text
    words = [" ".join(f"{chr(97 + (i * j) % 26)}{chr(97 + (i + j * j) % 26)}x{j}" for j in range(40)) for i in range(12)]
    # made-up documents: a copy, one with a benchmark question, and a line that stands on every site
    texts = [words[0], words[0], f"{words[1]} {question} {words[2]}", *[f"{w}\nSeen on every site." for w in words[3:]]]
    planted = spark.createDataFrame([(10_000_000 + i, t, "en", f"site {i}", len(t)) for i, t in enumerate(texts)], docs.schema)
    docs.union(planted).write.parquet(str(tmp_path / "documents.parquet"))
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    kept = docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{number}"))
        kept = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        seen[name] = {r.doc_id - 10_000_000: r.text for r in kept.where("doc_id >= 10000000").collect()}
    assert seen["toxicity"].keys() == seen["line dedup"].keys() == set(range(len(texts)))
    assert sum("every site" in t for t in seen["line dedup"].values()) == 1
    assert seen["near dedup"].keys() == seen["line dedup"].keys() - {1}
    assert seen["decontamination"].keys() == seen["near dedup"].keys() - {2}
    assert seen["mixing"] and seen["mixing"].keys() <= seen["decontamination"].keys()
    assert [*docs.columns, "finish"] == kept.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept.count()
