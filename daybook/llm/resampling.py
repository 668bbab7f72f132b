"""Draw the documents that look most like a target collection, by importance resampling.

Runs of words are hashed into buckets. How much more often the target uses a bucket than the
corpus does is the bucket's gain, and the mean gain of a document's runs is its weight. Random
Gumbel noise added to the weights makes the highest scores a draw without replacement in
proportion to the weights.

The score at which the draw ends is found exactly, without sorting the corpus: every task gives
the median of the scores that are still in question, the median of these medians, weighted by
how many scores each stands for, parts them, and at least a quarter is ruled out in each pass.
Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from daybook.llm.tables import keep, map_rows

# Letters, digits and all characters beyond ASCII make words; A-Z count as a-z, the rest is space.
WORD_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127
                   else 32 for byte in range(256))
SCORES_AT_ONCE = 1 << 20     # scores per median
FEW = 1 << 16                # scores still in question that are fetched and sorted outright
LAST = (1 << 63) - 1         # stands for a null id when ties are settled


class Buckets(dict):
    """Buckets of features, remembered up to a bounded number of different features."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[feature] = zlib.crc32(feature) % self.count
        return value

    def of(self, text: bytes | None, longest: int) -> tuple[np.ndarray, int]:
        """The buckets of all runs of 1 to ``longest`` words, repeats included, and the number of words."""
        words = text.translate(WORD_BYTES).split() if text else []
        features = words if longest == 1 else [
            b" ".join(words[at:at + size]) for size in range(1, longest + 1) for at in range(len(words) - size + 1)]
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features)), len(words)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all whole texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]):
        known, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(known.of(text.as_py(), longest)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "times"])

    counts = np.zeros(buckets, np.int64)
    sums = texts.select(F.col(text_column).cast("binary")).mapInArrow(run, "bucket long, times long")
    for bucket, times in sums.groupBy("bucket").agg(F.sum("times")).collect():     # at most one row per bucket
        counts[bucket] = times
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of the target's smoothed share over the source's, rounded down."""
    size, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel(seed: int, name: object) -> int:
    """A thousand times a Gumbel-distributed number that follows from the seed and a document's id."""
    draw = int(hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def score_documents(documents: DataFrame, gains: np.ndarray, seed: int, id_column: str = "doc_id",
                    text_column: str = "text", longest: int = 1) -> DataFrame:
    """``(id, n_words, n_features, weight, score)`` per document; texts without words weigh 0."""
    known = Buckets(len(gains))

    def compute(row):
        buckets, n_words = known.of(row[1], longest)
        weight = int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0
        return row[0], n_words, len(buckets), weight, weight + gumbel(seed, row[0])

    return map_rows(documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")), compute,
                    "id long, n_words long, n_features long, weight long, score long")


def _medians(keys: DataFrame, low: tuple | None, high: tuple | None, pivot: tuple | None) -> list[tuple[bool, int, tuple]]:
    """(after the pivot, how many, their median) of keys between the bounds, for every SCORES_AT_ONCE of them."""
    def before(parts: list[np.ndarray], key: tuple) -> np.ndarray:
        first, second, third = parts
        return (first < key[0]) | (first == key[0]) & ((second < key[1]) | (second == key[1]) & (third < key[2]))

    def run(batches):
        held, size = [], 0

        def found():
            parts = [np.concatenate(x) for x in zip(*held)]
            order = np.lexsort(parts[::-1])
            parts = [part[order] for part in parts]
            cut = int(before(parts, pivot).sum()) if pivot else 0
            # The pivot itself belongs to neither side.
            skip = int(cut < len(order) and pivot == tuple(int(part[cut]) for part in parts))
            for after, start, end in ((False, 0, cut), (True, cut + skip, len(order))):
                if end > start:
                    yield after, end - start, *(int(part[(start + end - 1) // 2]) for part in parts)

        def rows():
            columns = zip(*found())
            types = [pa.bool_(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)] or
                                              [pa.array([], t) for t in types], names=["after", "n", "a", "b", "c"])

        for batch in batches:
            parts = [column.to_numpy() for column in batch.columns]
            inside = np.ones(len(parts[0]), bool)
            if low:
                inside &= ~before(parts, (*low[:2], low[2] + 1))
            if high:
                inside &= before(parts, high)
            held.append([part[inside] for part in parts])
            size += int(inside.sum())
            if size >= SCORES_AT_ONCE:
                yield rows()
                held, size = [], 0
        if size:
            yield rows()

    return [(row[0], row[1], tuple(row[2:])) for row in
            keys.mapInArrow(run, "after boolean, n long, a long, b long, c long").collect()]


def kth_smallest(keys: DataFrame, k: int, few: int = FEW) -> tuple[int, int, int]:
    """The ``k``-th smallest (from 1) of the distinct rows of three non-null 64-bit columns."""
    low = high = pivot = None
    chosen = _medians(keys, None, None, None)
    while True:
        remaining = sum(n for _, n, _ in chosen)
        if remaining <= few:
            a, b, c = (F.col(name) for name in keys.columns)

            def before(key):
                return (a < key[0]) | (a == key[0]) & ((b < key[1]) | (b == key[1]) & (c < key[2]))

            if low:
                keys = keys.where(~before((*low[:2], low[2] + 1)))
            if high:
                keys = keys.where(before(high))
            return sorted(map(tuple, keys.collect()))[k - 1]
        half, passed = remaining / 2, 0
        for _, n, median in sorted(chosen, key=lambda x: x[2]):
            passed += n
            if passed >= half:
                pivot = median
                break
        sides = _medians(keys, low, high, pivot)
        smaller = sum(n for after, n, _ in sides if not after)
        if k == smaller + 1:
            return pivot
        if k <= smaller:
            high = pivot
        else:
            low, k = pivot, k - smaller - 1
        chosen = [side for side in sides if side[0] == (low == pivot)]


def _ranks(winners: DataFrame) -> DataFrame:
    """``(row, rank)`` of the winners in order, numbered within the sorted ranges and then moved up."""
    within = F.monotonically_increasing_id()
    ordered = keep(winners.orderBy("order", "tie", "row").select(
        "row", F.shiftright(within, 33).alias("range"), within.bitwiseAND((1 << 33) - 1).alias("at")), "drawn-documents")
    # One row per sorted range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy("range").count().select(
        F.col("range").alias("_range"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return ordered.join(ranges, F.col("range") == F.col("_range")).select(
        F.col("row").alias("_row"), (F.col("before") + F.col("at") + 1).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text",
             buckets: int = 10_000, longest: int = 1) -> DataFrame:
    """``(id, n_words, n_features, weight, score, rank)`` per document; ``rank`` is null for those not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` percent with the highest scores
    are drawn, rounded down; ties go to the smaller id. Null texts have no words; rows that repeat
    an id each take part; null ids lose ties. Without documents there are no rows; an empty
    target is a uniform one. Bucket counts cover both tables whole.
    """
    gains = bucket_gains(bucket_counts(documents, text_column, buckets, longest),
                         bucket_counts(target, target_text_column, buckets, longest))
    scored = keep(score_documents(documents, gains, seed, id_column, text_column, longest)
                  .withColumn("row", F.monotonically_increasing_id()), "resampling-scores")
    keys = scored.where(F.col("n_words") >= min_words).select(
        (-F.col("score")).alias("order"), F.coalesce("id", F.lit(LAST)).alias("tie"), "row")
    drawn = keys.count() * percent // 100
    if not drawn:
        return scored.select("id", "n_words", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    order, tie, row = kth_smallest(keys, drawn)
    winners = keys.where((F.col("order") < order) | (F.col("order") == order) & (
        (F.col("tie") < tie) | (F.col("tie") == tie) & (F.col("row") <= row)))
    return (scored.join(_ranks(winners), F.col("row") == F.col("_row"), "left")
            .select("id", "n_words", "n_features", "weight", "score", "rank"))
