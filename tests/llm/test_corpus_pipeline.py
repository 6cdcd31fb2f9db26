"""The corpus pipeline on made-up documents: each stage does its part, and the last adds shards."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and market house river with from light stone every window garden".split(),
         "de": "der die und markt haus fluss mit von licht stein jedes fenster garten".split()}


def _tables(spark, root):
    rnd = random.Random(13)
    rows = [(i, " ".join(rnd.choices(WORDS[lang], k=60)), lang, f"s{i % 3}") for i in range(200) for lang in (["en", "de"][i % 2],)]
    item = " ".join(f"item{n}" for n in range(20))
    rows += [(900 + i, rows[4][1], "en", "s1") for i in range(5)]  # copies
    rows += [(950, f"{rows[6][1]} {item}", "en", "s1"), (960, None, None, None), (961, "", "en", "s0"), (962, "123 456", None, "s2")]
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_stages_drop_copies_benchmarks_and_texts_without_language(spark, tmp_path):
    root = str(tmp_path)
    _tables(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert len(stages) == 5
    known = stages["language ID"](spark, docs, root)
    gone = {r.doc_id for r in docs.select("doc_id").exceptAll(known.select("doc_id")).collect()}
    assert gone == {960, 961, 962} and known.columns == docs.columns
    single = stages["SimHash near-dedup"](spark, known, root)
    assert single.where("doc_id = 4 OR doc_id BETWEEN 900 AND 904").count() == 1
    clean = stages["benchmark decontamination"](spark, known, root)
    assert {r.doc_id for r in known.select("doc_id").exceptAll(clean.select("doc_id")).collect()} == {950}

    out = corpus_pipeline.run(spark, root)
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert not kept & {950, 960, 961, 962} and len(kept & {4, *range(900, 905)}) <= 1 and len(kept) > 100
    assert set(docs.columns) < set(out.columns) and out.groupBy("shard", "slot").count().where("count > 1").count() == 0


def test_no_documents(spark, tmp_path):
    for table, schema in (("documents", DOCS), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
