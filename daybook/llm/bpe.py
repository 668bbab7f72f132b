"""Byte-level BPE encoding and decoding as a tree of text parts.

Encoding is a monoid: the tokens of a text follow from the tokens of its halves and a window
around the cut. The split pattern never puts a character other than white space before white
space inside one match, so a place where a space follows such a character is a match boundary
whatever surrounds it, and nothing before it depends on what comes after. Two encoded halves
are therefore joined by growing a window from the cut until it meets such a place on either
side, encoding the window anew and keeping every token outside it.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, functions as F

from daybook.llm.tables import map_rows, with_field

# Contractions, words, numbers and runs of other characters with one leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16384       # texts up to this length are encoded in one piece
DECODE_LEAF = 65536      # ids decoded in one piece
WINDOW = 64              # characters first tried on either side of a cut
SAFE = re.compile(r"\S ")


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoding from the lines ``base64(token) rank`` of a vocabulary file, no special tokens."""
    table = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _left_window(text: str, start: int, cut: int) -> int:
    """The last safe boundary before ``cut`` in text[start:cut], or ``start``."""
    size = WINDOW
    while True:
        low = max(start, cut - size)
        last = None
        for last in SAFE.finditer(text, low, cut):
            pass
        if last:
            return last.start() + 1
        if low == start:
            return start
        size *= 2


def _right_window(text: str, cut: int, end: int) -> int:
    """The first safe boundary after ``cut`` in text[cut:end], or ``end``."""
    found = SAFE.search(text, cut, end)
    return found.start() + 1 if found else end


def encode_text(encoding: tiktoken.Encoding, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """Ids of a whole text, equal to encoding it in one piece."""
    def encode(start: int, end: int) -> np.ndarray:
        return np.array(encoding.encode_ordinary(text[start:end]), np.uint32)

    def tree(start: int, end: int) -> list[np.ndarray]:
        """Pieces of ids whose concatenation encodes text[start:end]."""
        if end - start <= leaf_chars:
            return [encode(start, end)]
        cut = (start + end) // 2
        left, right = tree(start, cut), tree(cut, end)
        low, high = _left_window(text, start, cut), _right_window(text, cut, end)
        return [*_drop(left[::-1], len(encode(low, cut)), last=True)[::-1], encode(low, high),
                *_drop(right, len(encode(cut, high)), last=False)]

    return np.concatenate(tree(0, len(text)))


def _drop(pieces: list[np.ndarray], count: int, last: bool) -> list[np.ndarray]:
    """Pieces without ``count`` ids at their outer end; the list starts at that end."""
    pieces = list(pieces)
    while count and pieces:
        if len(pieces[0]) > count:
            pieces[0] = pieces[0][:-count] if last else pieces[0][count:]
            count = 0
        else:
            count -= len(pieces.pop(0))
    return pieces


def decode_ids(encoding: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes of all ids; halves are decoded apart and concatenated."""
    if len(ids) <= DECODE_LEAF:
        return encoding.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode_ids(encoding, ids[:half]) + decode_ids(encoding, ids[half:])


def _read_ranks(df: DataFrame, path: str):
    """The vocabulary file's bytes (a megabyte or so), sent to the executors once."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, ranks_path: str, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """``(id, ids)`` per document; ``ids`` is binary, little-endian unsigned 32-bit integers.

    Null texts encode like empty ones, to no ids. Rows that repeat an id each get a row, other
    columns are left out, and an empty table gives no rows. ``ranks_path`` is read where the
    job is defined.
    """
    ranks = _read_ranks(documents, ranks_path)
    named = documents.select(F.col(id_column).alias("id"))

    def compute(row):
        return row[0], encode_text(load_encoding(ranks.value), row[1] or "").astype("<u4").tobytes()

    return map_rows(documents.select(F.col(id_column), F.col(text_column)), compute,
                    with_field(named, "ids", "binary"), rows=256)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(id, ids)`` as from :func:`encode` to ``(id, ids, decoded)`` with the texts' bytes."""
    ranks = _read_ranks(encoded, ranks_path)

    def compute(row):
        return *row, decode_ids(load_encoding(ranks.value), np.frombuffer(row[-1], "<u4"))

    return map_rows(encoded, compute, with_field(encoded, "decoded", "binary"), rows=256)
