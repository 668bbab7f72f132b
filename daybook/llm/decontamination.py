"""Benchmark decontamination: find test items inside documents by shingle containment.

Items are partitioned by their number of distinct shingles. Each partition gives its items a
bottom-k MinHash sketch, with k one more than the shingles that an item of the partition's
largest size may lack at the threshold; a document that contains the item therefore always
holds at least one sketch value, however long it is. Documents are matched against all
sketches in one pass, and candidates are verified by exact containment of the item's shingles.
Items shorter than a shingle are looked for as runs of their own length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from daybook.llm.tables import map_rows
from pyspark.sql.types import StructType

MIX = np.uint64(0x9E3779B97F4A7C15)      # odd multiplier that spreads word hashes over shingles
TABLE_BITS = 20                          # first look-up of shingle hashes, by their top bits
BLOCK_BYTES = 8_000_000                  # benchmark text searched for in one pass over the documents
COMMON_SHARE, COMMON_LEAST = 0.001, 10   # an item shorter than a shingle is common in more documents than both allow
# UTF-8 characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile(rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe3[\x80-\x83\x87\x90-\xbf][\x80-\xbf]"
                      rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xef[\xa4-\xab][\x80-\xbf]|\xef\xbd[\xa6-\xbf]|\xef\xbe[\x80-\x9f]"
                      rb"|\xf0[\xa0-\xb3][\x80-\xbf]{2}")
WIDE_SPACE = "\u3000".encode()


class WordHashes(dict):
    """XXH64 of words, remembered up to a bounded number of different words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def words_of(text: bytes | None) -> list[bytes]:
    """Runs without white space, with A-Z in lower case; scripts without spaces give a word per character."""
    if not text:
        return []
    if not text.isascii():
        text = UNSPACED.sub(rb" \g<0> ", text.replace(WIDE_SPACE, b" "))
    return text.lower().split()


def word_hashes(words: list[bytes], known: WordHashes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, span: int) -> np.ndarray:
    """One hash per run of ``span`` words, from the words' hashes; a shorter text has none."""
    mixed = np.full(max(0, len(hashes) - span + 1), span, np.uint64)
    for at in range(span if len(mixed) else 0):
        mixed = (mixed ^ hashes[at:at + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


class Sketches:
    """The items of one block of the benchmark, ready to be looked for in documents."""

    def __init__(self, items: list[tuple], size: int, threshold: float):
        self.threshold, known = threshold, WordHashes()
        self.spans: set[int] = set()             # lengths of the runs that make up the items
        self.items, self.by_hash, everything = [], {}, []
        self.short: set[int] = set()             # positions of items shorter than a shingle
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            span = min(size, len(words))
            self.spans.add(span)
            hashes = np.unique(shingle_hashes(word_hashes(words, known), span))
            shingles = frozenset(b" ".join(words[at:at + span]) for at in range(len(words) - span + 1))
            largest = (1 << len(shingles).bit_length()) - 1
            sketch = hashes[:floor(largest * (1 - threshold) + 1e-9) + 1]
            for value in sketch.tolist():
                self.by_hash.setdefault(value, []).append(len(self.items))
            if len(words) < size:
                self.short.add(len(self.items))
            self.items.append((item, shingles))
            everything.append(hashes)
        self.sketched = self._table(np.array(list(self.by_hash), np.uint64))
        self.hashes = np.unique(np.concatenate(everything)) if everything else np.empty(0, np.uint64)

    @staticmethod
    def _table(hashes: np.ndarray) -> np.ndarray:
        table = np.zeros(1 << TABLE_BITS, bool)
        table[hashes >> np.uint64(64 - TABLE_BITS)] = True
        return table

    def find(self, text: bytes | None, known: WordHashes) -> Iterator[tuple]:
        """(item, shared shingles, item's shingles) of the items that ``text`` contains."""
        for index, shared in self.places(text, known):
            yield self.items[index][0], shared, len(self.items[index][1])

    def places(self, text: bytes | None, known: WordHashes) -> Iterator[tuple[int, int]]:
        """(position in ``items``, shared shingles) of the items that ``text`` contains."""
        words = words_of(text)
        single = word_hashes(words, known)
        runs = {span: shingle_hashes(single, span) for span in self.spans}
        found = set()
        for hashes in runs.values():
            likely = hashes[self.sketched[hashes >> np.uint64(64 - TABLE_BITS)]]
            found.update(item for value in set(likely.tolist()) for item in self.by_hash.get(value, ()))
        if not found:
            return
        shingles = {b" ".join(words[at:at + span]) for span, hashes in runs.items()
                    for at in np.flatnonzero(np.isin(hashes, self.hashes)).tolist()}
        for index in sorted(found):
            wanted = self.items[index][1]
            shared = len(wanted & shingles)
            if shared >= self.threshold * len(wanted) - 1e-9:
                yield index, shared


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, size: int, threshold: float):
    """Broadcast sketches, each for a part of the benchmark of a bounded size."""
    items = benchmark.select(F.col(item_column), F.col(text_column).cast("binary").alias("_text")).distinct()
    volume = items.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    count = -(-volume // BLOCK_BYTES)
    for number in range(count):
        part = items.where(F.pmod(F.xxhash64(item_column, "_text"), F.lit(count)) == number)
        yield benchmark.sparkSession.sparkContext.broadcast(
            Sketches([(row[0], bytes(row[1] or b"")) for row in part.collect()], size, threshold))


def contained_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                    shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(id, item, n_shared, n_shingles, containment)`` for every item a document contains.

    An item is contained when at least ``threshold`` of its distinct shingles occur in the
    whole document, in any place. An item of fewer words than a shingle is contained where
    exactly its words follow each other. In scripts without spaces every character is a word.
    Items and documents that are null or have no word match nothing.
    Repeated document rows are reported each, repeated items once. The benchmark is read in
    blocks of about 8 MB, with one pass over the documents for each.
    """
    schema = StructType([documents.select(F.col(id_column).alias("id")).schema[0],
                         benchmark.select(F.col(item_column).alias("item")).schema[0],
                         *StructType.fromDDL("n_shared long, n_shingles long, containment double").fields])
    lists = StructType([schema[0], *StructType.fromDDL(
        f"found array<struct<item:{schema[1].dataType.simpleString()},shared:long,shingles:long>>").fields])
    selected = documents.select(F.col(id_column), F.col(text_column).cast("binary").alias("_text"))
    result = documents.sparkSession.createDataFrame([], schema)
    for sketches in _blocks(benchmark, item_column, item_text_column, shingle_words, threshold):
        known = WordHashes()

        def compute(row, sketches=sketches, known=known):
            found = [dict(item=item, shared=shared, shingles=shingles)
                     for item, shared, shingles in sketches.value.find(row[1], known)]
            return (row[0], found) if found else None

        found = map_rows(selected, compute, lists).select("id", F.explode("found").alias("f")).select(
            "id", "f.item", F.col("f.shared").alias("n_shared"), F.col("f.shingles").alias("n_shingles"),
            (F.col("f.shared") / F.col("f.shingles")).alias("containment"))
        result = result.unionAll(found)
    return result


def _common(documents: DataFrame, sketches, text_column: str) -> frozenset[int]:
    """Positions of the short items that are everyday wording: too many documents contain them.

    At most one number per item of the block reaches the driver.
    """
    if not sketches.value.short:
        return frozenset()
    known = WordHashes()

    def short(row):
        found = [index for index, _ in sketches.value.places(row[0], known) if index in sketches.value.short]
        return (found,) if found else None

    counts = (map_rows(documents.select(F.col(text_column).cast("binary")), short, "found array<int>")
              .select(F.explode("found").alias("item")).groupBy("item").count())
    most = max(COMMON_LEAST, COMMON_SHARE * documents.count())
    return frozenset(row["item"] for row in counts.where(F.col("count") > most).select("item").collect())


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text",
                            shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with their columns unchanged, in one pass per block.

    An item shorter than a shingle, such as a single word, says nothing where it is everyday wording.
    It removes no document if more than ten documents and more than one in a thousand contain it;
    ``contained_items`` reports it all the same. Null and empty texts stay, as do rows with null
    or repeated ids, each judged by its own text. An empty table or benchmark changes nothing.
    """
    given = documents
    for sketches in _blocks(benchmark, item_column, item_text_column, shingle_words, threshold):
        known, at = WordHashes(), documents.columns.index(text_column)
        common = _common(given, sketches, text_column)

        def clean(batches, sketches=sketches, known=known, at=at, common=common):
            for batch in batches:
                texts = (value.as_py() for value in batch.column(at))
                keep = [all(index in common for index, _ in sketches.value.places(text.encode() if text else None, known))
                        for text in texts]
                yield batch.filter(pa.array(keep, pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
