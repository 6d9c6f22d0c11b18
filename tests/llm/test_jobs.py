"""The columns that the jobs return, recounted in plain Python over small stored tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from examflow.llm import jobs


@pytest.fixture(scope="module")
def docs(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_byte_bpe(spark, odd, docs):
    folder = os.environ["TOKENIZER_DIR"]
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    out = jobs.byte_bpe_round_trip(spark, odd).collect()
    assert len(out) == len(docs)
    for r in out:
        ids = np.array(encoding.encode_ordinary(docs[r.doc_id].text or ""), "<u4")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), _sha(ids.tobytes()), _sha((docs[r.doc_id].text or "").encode()))


def test_toxicity(spark, odd, docs):
    out = jobs.document_toxicity(spark, odd).collect()
    assert {r.doc_id for r in out} == set(docs)
    for r in out:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1
        assert r.predicted == (r.score >= 0.5)


def test_quality(spark, odd, docs):
    white = re.compile(r"[^\x20\x09-\x0D]+")
    out = jobs.document_quality(spark, odd).collect()
    assert {r.doc_id for r in out} == set(docs)
    for r in out:
        text = docs[r.doc_id].text or ""
        words = white.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if white.search(line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_packing(spark, odd, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, odd).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(docs)
    for doc_id, own in pieces.items():
        ids = np.array([*tokenizer.encode(docs[doc_id].text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = [ids[i : i + 4096] for i in range(0, len(ids), 4096)]
        assert sorted(own) == [(k, 4096 * k, len(part), zlib.crc32(part.tobytes())) for k, part in enumerate(parts)]
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist()
        assert sum(n for _, n in own) <= 4096


def test_sharding(spark, odd, docs):
    out, slots = jobs.sharded_documents(spark, odd).collect(), defaultdict(list)
    assert {r.doc_id for r in out} == set(docs)
    for r in out:
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 1, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_archives(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    first = {}
    for page_id in sorted(pages, reverse=True):
        first[pages[page_id]] = page_id
    out = jobs.archived_pages(spark, odd).collect()
    assert sorted(r.page_id for r in out) == sorted(pages)
    for r in out:
        payload = pages[r.page_id]
        original = first[payload]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))


def test_repeats(spark, odd, docs):
    length, texts = 400, {k: (r.text or "").encode() for k, r in docs.items()}
    starts = Counter(hash(text[i : i + length]) for text in texts.values() for i in range(len(text) - length + 1))
    out = {r.doc_id: r for r in jobs.documents_without_repeats(spark, odd).collect()}
    assert set(out) == set(docs)
    for doc_id, text in texts.items():
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - length + 1):
            if starts[hash(text[i : i + length])] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int(np.sum(gone & ~np.append(False, gone[:-1])))
        r = out[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), int(gone.sum()), spans, _sha(kept))
