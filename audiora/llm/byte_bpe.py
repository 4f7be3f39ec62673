"""Byte-level BPE: whole texts to token ids and back to the exact bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiora.llm.tables import small_slices

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts longer than this many characters are encoded in parts.
PART_CHARS = 1 << 16

# A match of the split pattern never runs from a non-space into a space, so a
# text may be cut there without changing any token.
_SAFE_CUT = re.compile(r"\S(?=[ \n])")


class Codec:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._encoding = tiktoken.Encoding(
            "texts", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        self._merges = merges
        spaces = SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}")
        spaces = spaces.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
        self._pieces = regex.compile(spaces)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        """Takes its whole input for one piece; only huge runs need it."""
        return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=self._merges, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(self._encode_part(part) for part in parts(text))

    def _encode_part(self, part: str) -> bytes:
        if len(part) <= 2 * PART_CHARS:
            return _packed(self._encoding, part)
        # A part this long holds one huge run without a safe cut. Splitting it
        # here keeps the encoder's own pattern matcher from running out of stack.
        return b"".join(_packed(self._whole, piece) for piece in self._pieces.findall(part))

    def decode(self, ids: bytes) -> bytes:
        return self._encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def _packed(encoding: tiktoken.Encoding, text: str) -> bytes:
    return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


def parts(text: str):
    """Cut a text at safe places into parts of at least PART_CHARS characters, but for the last."""
    start = 0
    while len(text) - start > PART_CHARS:
        cut = _SAFE_CUT.search(text, start + PART_CHARS - 1)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


@lru_cache(maxsize=4)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit integers) and ``n_tokens``.

    Texts are encoded whole and without special tokens. A null text counts as
    empty and gets no tokens. Columns of these two names are replaced; all
    other columns and rows, repeated ones too, stay as they are.

    The rank file is a vocabulary of bounded size; it is read once and sent to
    the executors.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = codec(ranks.value)
        for texts in small_slices(batches):
            yield pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    encoded = docs.withColumn("token_ids", encode(F.col(text)))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_ids(tokens: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the exact bytes that the packed token ids stand for (null ids: null)."""
    ranks = tokens.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = codec(ranks.value)
        for packed in small_slices(batches):
            yield pa.array([None if not p.is_valid else decoder.decode(p.as_py()) for p in packed], pa.binary())

    return tokens.withColumn("decoded", decode(F.col(ids)))
