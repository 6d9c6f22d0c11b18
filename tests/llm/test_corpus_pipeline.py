"""The corpus pipeline: every stage's decisions take effect and clean documents come through."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline


def test_stages_on_the_stored_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns, name
        assert before / 3 < docs.count() <= before
        if name == "quality rules":
            left = Counter((labels[r.doc_id].toxic, labels[r.doc_id].quality) for r in docs.select("doc_id").collect() if r.doc_id in labels)
            good = sum(r.toxic == 0 and r.quality == 1 for r in labels.values())
            assert left[0, 1] > 0.95 * good
            assert sum(n for (toxic, quality), n in left.items() if toxic or not quality) < 0.05 * len(labels)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}
    used = Counter()
    for r in packed:
        assert len(np.frombuffer(r.token_ids, "<u4")) == r.length
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 4096
    assert len(used) <= sum(used.values()) / 4096 * 1.02 + 1


def test_near_duplicates_keep_rows_whose_ids_are_null_or_repeated(spark):
    rows = [(None, "one"), (None, "two"), (1, "three"), (1, "four"), (1, "four"), (2, "one")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in kept) == ["four", "one", "three", "two"]


def test_passages_of_fifty_short_words_are_cut(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    unspaced = "".join(chr(0x4E00 + i) for i in range(140))
    texts = [f"one {passage} two", f"three\n{passage}\nfour", f"five {unspaced}", f"six {unspaced}", "seven " + passage[:150]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0L as n_chars")
    cut = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert cut == {0: ["one", "two"], 1: ["three", "four"], 2: ["five"], 3: ["six"], 4: texts[4].split()}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "s", 0)]])
def test_whole_run_on_odd_documents(spark, tmp_path, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
