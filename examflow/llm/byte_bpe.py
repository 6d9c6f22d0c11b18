"""Byte-level BPE encoding and decoding with a local rank file.

Token ids travel as a binary column of little-endian unsigned 32-bit integers:
a quarter of the size of an array of longs once compressed, and hashes,
lengths and checksums of the ids stay built-in Spark functions.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Characters in one call of the tokenizer; longer texts are cut at safe boundaries.
SPAN_CHARS = 1 << 16

_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match of the split pattern goes on from a non-space character to white space.
_SAFE_BOUNDARY = re.compile(rf"(?<=[^{_WHITE}])(?=[{_WHITE}])")
# The pattern's look-ahead recurses over white space and fails on very long runs.
LONG_RUN = 4096
_LONG_WHITE_RUN = re.compile(rf"[{_WHITE}]{{{LONG_RUN},}}")


def rank_file(folder: str | None = None, name: str = RANK_FILE) -> str:
    """Path of a rank file in `folder`, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_spans(text: str, span_chars: int = SPAN_CHARS) -> Iterator[str]:
    """`text` in consecutive parts that encode independently of each other.

    A part is longer than `span_chars` only while no safe boundary follows.
    """
    start = 0
    while len(text) - start > span_chars:
        boundary = _SAFE_BOUNDARY.search(text, start + span_chars)
        if boundary is None:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:] if start else text


def encode_text(bpe: tiktoken.Encoding, text: str, span_chars: int = SPAN_CHARS) -> list[int]:
    """The ids of the whole text, as one call of the tokenizer would give them."""
    if len(text) < LONG_RUN:
        return bpe.encode_ordinary(text)
    ids: list[int] = []
    for span in safe_spans(text, span_chars):
        start = 0
        for run in _LONG_WHITE_RUN.finditer(span):
            # The last character of a run goes with what follows, if anything does.
            end = run.end() - (run.end() < len(span))
            ids += bpe.encode_ordinary(span[start : run.start()])
            ids += bpe._encode_single_piece(span[run.start() : end])
            start = end
        ids += bpe.encode_ordinary(span[start:])
    return ids


def encode(text: Column, ranks: str | None = None) -> Column:
    """Token ids of each whole text, as packed 32-bit integers; a null text gives no ids.

    `ranks` is a rank file's path as the executors see it.  Special-token
    strings in a text are ordinary text.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        bpe = encoding(ranks or rank_file())
        return pa.array([np.array(encode_text(bpe, t.as_py() or ""), "<u4").tobytes() for t in texts], pa.binary())

    return encoded(text)


def decode(token_ids: Column, ranks: str | None = None) -> Column:
    """The raw bytes that packed token ids stand for; they need not be whole characters.

    Null ids give no bytes; an id outside the vocabulary fails the job.
    """

    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        bpe = encoding(ranks or rank_file())
        return pa.array([bpe.decode_bytes(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in packed], pa.binary())

    return decoded(token_ids)


def token_count(token_ids: Column) -> Column:
    return F.coalesce(F.octet_length(token_ids) / 4, F.lit(0)).cast("long")
