"""Token ids of whole texts by a lower-casing word-level BPE tokenizer, cut into pieces for packing."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"

# Characters of a text that are encoded at a time.
_SPAN = 1 << 20
# Chunks with other characters than plain ones whose ids are remembered.
_REMEMBERED = 1 << 14

# Plain text is ASCII and Latin letters; composed and lower-cased letter by letter, it needs no tables.
_PLAIN = "\t\n\r -~\xc0-\xd6\xd8-\xf6\xf8-\xff"
_OTHER = re.compile(f"[^{_PLAIN}]").search
_OTHER_CHUNKS = re.compile(f"([^ \n]*[^{_PLAIN}][^ \n]*)").split
# The tokenizer's own split pattern, for lower-case plain text.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xff]+|[0-9]|[^\s0-9a-z\xdf-\xff]+").findall
# Byte-level models spell bytes that are not visible characters from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_SPELLING = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}
_WORD_END = "</w>"


class WordTokenizer:
    """Ids of a word-level BPE tokenizer, with the merges of plain text done for many words at once.

    The merges are kept as ranks of byte strings, a zero byte standing for a word's
    end.  White space always ends a word, so chunks with other characters can be
    left to the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.other = functools.lru_cache(_REMEMBERED)(self._encode_other)

        model = json.loads(self.tokenizer.to_str())["model"]
        byte = {c: bytes([b]) for b, c in _SPELLING.items()}
        # Single bytes, then each with a word's end, so that this is merged first.
        tokens = [*byte, *[c + _WORD_END for c, b in byte.items() if b != b"\0"], *["".join(pair) for pair in model["merges"]]]
        spelt = [b"".join(byte[c] for c in t.removesuffix(_WORD_END)) + b"\0" * t.endswith(_WORD_END) for t in tokens]
        self.ids = np.array([model["vocab"][t] for t in tokens], "<u4")
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks={t: rank for rank, t in enumerate(spelt)}, special_tokens={})

    def _encode_other(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_plain(self, text: str) -> bytes:
        words = _WORDS(text.lower())
        return self.ids[self.merges.encode_ordinary("\0".join(words) + "\0")].tobytes() if words else b""

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, without special tokens, as packed 32-bit integers."""
        packed, start = [], 0
        while start < len(text):
            end = text.find(" ", start + _SPAN)
            span = text[start : end if end > 0 else len(text)]
            start += len(span)
            # Every second part is a chunk with other characters.
            parts = _OTHER_CHUNKS(span) if _OTHER(span) else [span]
            packed += [self.other(part) if k % 2 else self._encode_plain(part) for k, part in enumerate(parts)]
        return b"".join(packed)


@functools.lru_cache(maxsize=2)
def tokenizer_at(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _own_tokenizer(path: str | None) -> WordTokenizer:
    return tokenizer_at(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_pieces(text: Column, capacity: int, end_id: int, tokenizer: str | None = None) -> Column:
    """Each whole text's ids and `end_id`, cut into pieces of `capacity` ids; only the last may be shorter.

    Pieces are packed little-endian 32-bit integers.  A null or empty text gives
    the piece [end_id].  `tokenizer` is the file's path as the executors see it,
    by default in the folder named by TOKENIZER_DIR.
    """

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        own, end = _own_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        encoded = (own.encode(t.as_py() or "") + end for t in texts)
        return pa.array([[ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)] for ids in encoded], pa.list_(pa.binary()))

    return cut(text)


def token_stream(text: Column, end_id: int, tokenizer: str | None = None) -> Column:
    """A struct of each whole text's packed `ids`, with `end_id`, and `ids_before`, the number of ids earlier in the task."""

    @F.arrow_udf("ids binary, ids_before long")
    def laid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, end, total = _own_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        for texts in batches:
            ids = [own.encode(t.as_py() or "") + end for t in texts]
            sums = total + np.cumsum([0, *[len(i) // 4 for i in ids]])
            total = int(sums[-1])
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(sums[:-1], pa.int64())], ["ids", "ids_before"])

    return laid.asNondeterministic()(text)
