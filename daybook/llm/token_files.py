"""Token ids as compact binary files: frequency-ranked, byte-aligned, read by table look-up.

Every id is replaced by its rank among the ids of its block, the most frequent first, so that
small numbers are common. A number takes one to four bytes; two bits in a separate control byte say
how many, four numbers to a control byte. A control byte so decodes by one look-up in a table of
256 byte masks, with no branch per id.

A dataset is a folder:

- ``tokens``: files of blocks in ascending document id order. A block is a header (HEADER: mark,
  documents, ids, ranks, bytes of ids), the documents' ids (64 bits; NO_ID for null), their numbers
  of ids and the ids of the ranks (32 bits), control bytes, number bytes, and END.
- ``index``: per file how many ids all files before it hold, as Parquet. It is written last: a
  folder without an index is unfinished.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from daybook.llm.pieces import PieceTable
from daybook.llm.tables import text_groups

HEADER = struct.Struct("<4sIQIQ")
MARK, END = b"TOK1", "\nEND\n"
NO_ID = -(1 << 63)
BLOCK_IDS = 1 << 21          # a block is closed once it holds this many ids, about 4 MB
FILE_BLOCKS = 8
TEXTS_AT_ONCE = 2_000_000    # characters encoded together
MOST_WORDS = 800_000         # words remembered before the table starts anew
# ASCII signs that end words, and never belong to a token with the letter or digit before them.
SIGNS = '.,;:!?&$#*%)"'

# For each control byte, which of the four bytes of its four numbers are stored.
STORED = np.arange(4)[None, None, :] <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 32-bit numbers to control bytes and number bytes."""
    numbers = np.concatenate([numbers.astype("<u4"), np.zeros(-len(numbers) % 4, "<u4")])
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, numbers.view(np.uint8).reshape(-1, 4, 4)[STORED[control]]


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` numbers that :func:`pack` stored."""
    numbers = np.zeros((len(control), 4, 4), np.uint8)
    numbers[STORED[control]] = data
    return numbers.reshape(-1).view("<u4")[:count]


@lru_cache(maxsize=2)
def _pieces(tokenizer: bytes) -> PieceTable:
    """Looks up words of a tokenizer that never joins characters across white space."""
    encoder = Tokenizer.from_buffer(tokenizer)
    special = {token.content: number for number, token in encoder.get_added_tokens_decoder().items()}

    def encode_each(words):
        ids = [found.ids for found in encoder.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([n for found in ids for n in found], np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def encode_apart(words):
        """All words as one text, which costs less than one by one; a special token parts them."""
        if not special or any(token in word for token in special for word in words):
            return encode_each(words)
        (text, mark), *_ = special.items()
        ids = np.array(encoder.encode_batch_fast([text.join(words)], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == mark)
        return np.delete(ids, marks), np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1

    suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
    ends_word = np.zeros(encoder.get_vocab_size() + 1, bool)
    ends_word[[number for token, number in encoder.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def encode(words):
        """Words of letters alone, nearly all, between spaces: the ids that end words part them."""
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        letters = [word for word, is_plain in zip(words, plain) if is_plain]
        ids = np.array(encoder.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ends_word[ids]) + 1
        # Some letters fall apart when they are normalised; their words then end more than once.
        if len(ends) != len(letters) or not letters:
            return encode_apart(words)
        if len(letters) == len(words):
            return ids, np.diff(ends, prepend=0)
        others, other_counts = encode_apart([word for word, is_plain in zip(words, plain) if not is_plain])
        counts = np.empty(len(words), np.int64)
        counts[plain], counts[~plain] = np.diff(ends, prepend=0), other_counts
        merged, of_letters = np.empty(len(ids) + len(others), np.uint32), np.repeat(plain, counts)
        merged[of_letters], merged[~of_letters] = ids, others
        return merged, counts

    parts = PieceTable(encode)

    def encode_parts(words):
        """New words by their letters in lower case and their closing signs, of which fewer are new."""
        pieces, starts = [], []
        for word in words:
            starts.append(len(pieces))
            stem = word.rstrip(SIGNS)
            if not stem[-1:].isalnum():
                pieces.append(word)
                continue
            pieces.append(stem.lower() if stem.isascii() and stem.isalpha() else stem)
            if len(stem) < len(word):
                pieces.append(word[len(stem):])
        ids, counts = parts.look_up(pieces)
        return ids, np.add.reduceat(counts, starts)

    return PieceTable(encode_parts, MOST_WORDS)


def _encode(table: PieceTable, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, each followed by ``end_id``, and how many each text has."""
    words, sizes = [], []
    for text in texts:
        before = len(words)
        if text:
            words += text.replace("\n", " ").split(" ")
        sizes.append(len(words) - before)
    ids, counts = table.look_up(words)
    ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)] if sizes else np.zeros(0, np.int64)
    return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


def _block(ids: list[np.ndarray], sizes: list[np.ndarray], tokens: list[np.ndarray]) -> bytes:
    ids, sizes, tokens = (np.concatenate(x) for x in (ids, sizes, tokens))
    times = np.bincount(tokens)
    id_of = np.argsort(-times, kind="stable")[:np.count_nonzero(times)]
    rank_of = np.empty(len(times), np.uint32)
    rank_of[id_of] = np.arange(len(id_of), dtype=np.uint32)
    control, data = pack(rank_of[tokens])
    return b"".join([HEADER.pack(MARK, len(ids), len(tokens), len(id_of), len(data)), ids.astype("<i8").tobytes(),
                     sizes.astype("<u4").tobytes(), id_of.astype("<u4").tobytes(), control.tobytes(), data.tobytes()])


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write all ids below ``path``, a new folder.

    The tokenizer file must describe one that treats words apart, as those with end-of-word marks
    do; texts are cut at spaces and line feeds, and each different word is encoded once. Null and
    empty texts have the end id alone. Null document ids come first; rows that repeat an id are all
    written, ordered by their texts; other columns are not written; an empty table gives no blocks.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def blocks(batches):
        ids, sizes, tokens, held = [], [], [], 0
        for group, group_texts in text_groups(batches, TEXTS_AT_ONCE):
            found, counts = _encode(_pieces(tokenizer.value), group_texts, end_id)
            names, start = group.fill_null(NO_ID).to_numpy(zero_copy_only=False), 0
            # Cut where a block is full; a document is never cut.
            for cut in [*np.flatnonzero(np.diff((held + np.cumsum(counts)) // BLOCK_IDS)) + 1, len(counts)]:
                part = counts[start:cut]
                ids.append(names[start:cut])
                sizes.append(part)
                tokens.append(found[:part.sum()])
                found, held, start = found[part.sum():], held + int(part.sum()), cut
                if held >= BLOCK_IDS:
                    yield _column("value", [_block(ids, sizes, tokens)])
                    ids, sizes, tokens, held = [], [], [], 0
        if ids:
            yield _column("value", [_block(ids, sizes, tokens)])

    # Hash and row number let equal ids spread over several ranges.
    order = ["id", "_hash", "_row"]
    (texts.withColumn("_hash", F.xxhash64("text")).withColumn("_row", F.monotonically_increasing_id())
     .repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
     .mapInArrow(blocks, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END).option("maxRecordsPerFile", FILE_BLOCKS).text(f"{path}/tokens"))

    # One row per file: small enough for one task at any size of the corpus.
    before = Window.orderBy(*_place(F.col("file"))).rowsBetween(Window.unboundedPreceding, -1)
    (_files(spark, path).mapInArrow(_totals, "file string, n_ids long")
     .withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{path}/index"))


def _place(file: Column) -> list[Column]:
    """A file's task and its number within the task; the random part of the name between them may look like either."""
    return [F.regexp_extract(file, pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]


def _column(name: str, values: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], names=[name])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/tokens").select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def _read_blocks(content: memoryview) -> Iterator[tuple[int, int, int, int, memoryview]]:
    """(documents, ids, ranks, bytes of ids, rest of the block) of every block of a file."""
    at, end = 0, END.encode()
    while at < len(content):
        mark, documents, count, ranks, size = HEADER.unpack_from(content, at)
        at += HEADER.size
        length = 12 * documents + 4 * ranks + -(-count // 4) + size
        if mark != MARK or content[at + length:at + length + len(end)] != end:
            raise ValueError("damaged block of token ids")
        yield documents, count, ranks, size, content[at:at + length]
        at += length + len(end)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = [sum(count for _, count, *_ in _read_blocks(memoryview(content.as_buffer())))
                  for content in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], names=["file", "n_ids"])


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Words remembered for writing, often by the same process, are of no use here and take much memory.
    _pieces.cache_clear()
    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            offset = 0
            for documents, count, ranks, size, block in _read_blocks(memoryview(content.as_buffer())):
                ids = np.frombuffer(block, "<i8", documents)
                sizes = np.frombuffer(block, "<u4", documents, 8 * documents)
                id_of = np.frombuffer(block, "<u4", ranks, 12 * documents)
                control = np.frombuffer(block, np.uint8, -(-count // 4), 12 * documents + 4 * ranks)
                data = np.frombuffer(block, np.uint8, size, len(block) - size)
                tokens = id_of[unpack(control, data, count)].tobytes()
                ends = np.cumsum(sizes, dtype=np.int64)
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * documents, pa.string()), pa.array(ids, mask=ids == NO_ID),
                     pa.array(offset + starts), pa.array(sizes.astype(np.int64)),
                     pa.array([tokens[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["file", "id", "offset", "n_tokens", "ids"])
                offset += count


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file, id, offset, n_tokens, ids)`` per document; ``ids`` are little-endian unsigned 32-bit integers.

    ``offset`` counts the ids before the document in its file; :func:`token_starts` turns it into
    a place in the whole corpus.
    """
    return _files(spark, path).mapInArrow(_read_documents, "file string, id long, offset long, n_tokens long, ids binary")


def token_starts(tokens: DataFrame, path: str) -> DataFrame:
    """Rows of :func:`read_token_files` with ``start``, the number of ids of all documents before each."""
    index = tokens.sparkSession.read.parquet(f"{path}/index").select(F.col("file").alias("_file"), "start")
    return (tokens.join(index, F.col("file") == F.col("_file"))
            .withColumn("start", F.col("start") + F.col("offset")).drop("_file"))
