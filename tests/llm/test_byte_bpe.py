"""Byte-level BPE: ids equal one call of the tokenizer on the whole text, and decode to its bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from examflow.llm import byte_bpe, jobs


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.encoding(byte_bpe.rank_file())


def test_cut_texts_encode_like_whole_ones(bpe):
    rng = random.Random(5)
    alphabet = "ab'sre  \n\t\x1c\x85　é12.!😀"
    for _ in range(300):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(4096, 4400)))
        span = rng.choice([1, 7, 50, 1000])
        assert "".join(byte_bpe.safe_spans(text, span)) == text
        assert byte_bpe.encode_text(bpe, text, span) == bpe.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 9000 + "x", "x" + "\n" * 9000, " \n" * 4000 + "a  b", "x" * 70000, "a" + " " * 5000 + "\tb" + " " * 6000])
def test_long_runs_encode_like_whole_ones(bpe, text):
    assert byte_bpe.encode_text(bpe, text, 100) == bpe.encode_ordinary(text)


def test_white_space_too_long_for_the_pattern_still_encodes(bpe):
    text = "a" + " " * 2_000_000 + "b"
    assert bpe.decode(byte_bpe.encode_text(bpe, text)) == text


def test_columns_hold_ids_and_bytes(spark, bpe):
    rows = [(1, "Hello there's <|endoftext|>"), (2, None), (3, ""), (4, "naïve 😀 " * 2000), (4, "naïve 😀 " * 2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", byte_bpe.encode(F.col("text")))
    for row in df.withColumn("back", byte_bpe.decode(F.col("ids"))).withColumn("n", byte_bpe.token_count(F.col("ids"))).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == bpe.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")
        assert row.n == len(row.ids) // 4
    assert df.filter("false").count() == 0


def test_half_a_character_decodes_to_its_bytes(spark, bpe):
    ids = [i for i in bpe.encode_ordinary("\U0001fae8")][:1]
    df = spark.createDataFrame([(bytearray(np.array(ids, "<u4").tobytes()),)], "ids binary")
    assert bytes(df.select(byte_bpe.decode(F.col("ids"))).head()[0]) == bpe.decode_bytes(ids)


def test_job_covers_every_document(spark, tiny):
    out = jobs.byte_bpe_round_trip(spark, tiny)
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("sha"))
    assert out.join(docs, "doc_id").filter("sha = decoded_sha256").count() == docs.count()
