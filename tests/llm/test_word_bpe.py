"""Word-level BPE: merging many words at once gives the ids of the tokenizer on the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from examflow.llm import word_bpe


def test_chunks_encode_like_whole_texts(spark, tiny):
    words = word_bpe.tokenizer_at(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER_FILE))
    rng = random.Random(2)
    parts = ["The", "don't", "'s", "É", "é", "́", "ΑΣ", "İ", "ß", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "...", "42", "<|endoftext|>", "中文", "😀", "\0", "\x01", "'", "!'s", "'re", "l'", "«", "×", "µ", "²", "½", "\r", "7", "x,y", "naïve!", "\\", "`", "·", "ª"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    texts += [r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()] + ["x" * 5000, "ab " * 5000]
    for text in texts:
        whole = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole, repr(text[:200])


def test_merged_words_equal_the_tokenizer():
    """Words made up of letters and of the vocabulary's own pieces, where merges compete most."""
    words = word_bpe.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER_FILE))
    rng = random.Random(5)
    pieces = [t for t in (t.removesuffix("</w>") for t in words.tokenizer.get_vocab()) if t.isascii() and t.isalpha()]
    letters = "abcdefghijklmnopqrstuvwxyzàâçéèêíñóöüß"
    made = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(30_000)]
    made += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 15))) + rng.choice(["", "", "...", "!?", "$$$"]) for _ in range(30_000)]
    for word in made:
        assert np.frombuffer(words.encode(word), "<u4").tolist() == words.tokenizer.encode(word, add_special_tokens=False).ids, word


def test_long_texts_are_encoded_in_spans(monkeypatch):
    words = word_bpe.tokenizer_at(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER_FILE))
    texts = ["", " ", "one two 3 it's naïve 中文 x. " * 20, "x" * 50, " " * 50, "a b" + "c" * 30]
    whole = [words.encode(text) for text in texts]
    monkeypatch.setattr(word_bpe, "_SPAN", 7)
    assert [words.encode(text) for text in texts] == whole


def test_pieces(spark):
    df = spark.createDataFrame([(1, "a b c d e"), (2, None), (3, ""), (4, "a b c")], "doc_id long, text string")
    out = {r.doc_id: [np.frombuffer(p, "<u4").tolist() for p in r.ids] for r in df.select("doc_id", word_bpe.token_pieces(F.col("text"), 4, 1).alias("ids")).collect()}
    assert [len(p) for p in out[1]] == [4, 2]
    assert out[2] == out[3] == [[1]]
    assert len(out[4]) == 1 and out[4][0][-1] == 1
