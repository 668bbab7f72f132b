"""Near-duplicate documents by SimHash fingerprints, compared as vertical bit planes.

A fingerprint is 64 bits; two documents are linked when at most ``max_distance`` bits differ.
If the 64 bits are cut into ``blocks`` parts, two linked fingerprints agree on at least
``blocks - max_distance`` of them, so every link meets under at least one such combination of
parts. Fingerprints that share a combination are compared bit-sliced: plane j holds bit j of 64
fingerprints per machine word, differing bits are added up for all 64 at once by carry-save
adders, and words in which every count has passed the radius are abandoned.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from daybook.llm.components import connected_components
from daybook.llm.tables import ROW_KEY, keep, map_rows, with_field, with_row_keys

BITS = 64
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
ROWS_PER_COUNT = 1 << 16     # hashes whose bits are unpacked at a time
QUERIES_AT_ONCE = 128        # fingerprints compared with the planes at a time
GROUP = 1024                 # small neighbouring key groups are compared together up to this size
CROWDED = 1 << 17            # fingerprints under one key that are compared in one task


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """Majority bits of the XXH64 (seed 42) of all word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer words is
    one shingle; a text without words, or null, has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - shingle_words + 1]
    hashes = np.array([digest(joined[a:b], 42)
                       for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist())], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), ROWS_PER_COUNT):
        part = hashes[at:at + ROWS_PER_COUNT]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id, bits)`` per document; ``bits`` is the fingerprint as a signed 64-bit integer."""
    def compute(row):
        value = fingerprint(row[1], shingle_words)
        return row[0], value - (1 << 64) if value >> 63 else value

    return map_rows(documents.select(id_column, F.col(text_column).cast("binary")), compute,
                    with_field(documents.select(F.col(id_column).alias("id")), "bits", "long"))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows: row j packs bit j of every fingerprint, 64 fingerprints to a word."""
    lanes = -len(values) % BITS
    bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)
    bits = np.vstack([bits, np.zeros((lanes, BITS), np.uint8)]) if lanes else bits
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _add(a, b, c):
    """Carry-save adder: three words of equal weight to a sum word and a carry word."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def within(queries: np.ndarray, planes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, lane) index pairs at most ``max_distance`` (under 8) bits apart."""
    n, words = len(queries), planes.shape[1]
    signs = (np.unpackbits(queries.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.uint64)
             * FULL)
    query = np.repeat(np.arange(n), words)
    word = np.tile(np.arange(words), n)
    ones = np.zeros(n * words, np.uint64)
    twos, fours, over = ones.copy(), ones.copy(), ones.copy()
    for at in range(0, BITS, 4):
        a, b, c, d = (planes[at + i][word] ^ signs[query, at + i] for i in range(4))
        ones, first = _add(ones, a, b)
        ones, second = _add(ones, c, d)
        twos, carry = _add(twos, first, second)
        over |= fours & carry
        fours ^= carry
        if at % 16 == 12:
            live = over | _above(ones, twos, fours, max_distance) != FULL
            if not live.all():
                query, word, ones, twos, fours, over = (
                    x[live] for x in (query, word, ones, twos, fours, over))
            if not len(query):
                break
    near = ~(over | _above(ones, twos, fours, max_distance))
    hit = np.flatnonzero(near)
    bits = np.unpackbits(near[hit].view(np.uint8), bitorder="little").reshape(-1, BITS)
    row, lane = np.nonzero(bits)
    return query[hit][row], word[hit][row] * BITS + lane


def _above(ones, twos, fours, limit: int):
    """Lanes whose three-bit count exceeds ``limit``."""
    above, equal = np.zeros_like(ones), np.full_like(ones, FULL)
    for plane, bit in ((fours, limit & 4), (twos, limit & 2), (ones, limit & 1)):
        if bit:
            equal = equal & plane
        else:
            above = above | (equal & plane)
            equal = equal & ~plane
    return above


def link_group(values: np.ndarray, labels: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(child, parent) labels, one per member that is linked to a smaller label of the group.

    Every fingerprint is compared once with all that still wait. When enough waiting
    fingerprints belong to one component they go next, and only against fingerprints outside
    it; a dense group of near copies so costs about one pass per batch over what is left.
    """
    order = np.argsort(labels, kind="stable")
    values, labels = values[order], labels[order]
    root = np.arange(len(values))
    waiting = root.copy()
    while len(waiting) > 1:
        same = root[waiting] == root[waiting[0]]
        alike = np.count_nonzero(same) >= QUERIES_AT_ONCE // 2
        chosen = np.flatnonzero(same)[:QUERIES_AT_ONCE] if alike else np.arange(min(QUERIES_AT_ONCE, len(waiting)))
        seeds, others = waiting[chosen], waiting[~same] if alike else waiting
        waiting = np.delete(waiting, chosen)
        if len(others):
            query, lane = within(values[seeds], bit_planes(values[others]), max_distance)
            real = lane < len(others)
            _join(root, seeds[query[real]], others[lane[real]])
    child = np.flatnonzero(root != np.arange(len(root)))
    return labels[child], labels[root[child]]


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of linked members; ``root`` keeps each member's smallest one."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root[:] = root[root]


def blocks_for(distinct: int, max_distance: int, group: int = 2048) -> int:
    """Parts to cut the fingerprint into so that evenly spread keys hold ``group`` rows at most."""
    blocks = max_distance + 1
    while distinct >> (BITS * (blocks - max_distance) // blocks) > group and blocks < 2 * max_distance + 2:
        blocks += 1
    return blocks


def _keys(bits, blocks: int, max_distance: int):
    """One key per combination of parts on which two linked fingerprints can agree."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, parts in enumerate(combinations(range(blocks), blocks - max_distance)):
        mask = sum(((1 << edges[p + 1]) - 1) ^ ((1 << edges[p]) - 1) for p in parts)
        mask = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(number), bits.bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*keys)


def _split_crowded(keyed: DataFrame) -> DataFrame:
    """Spread keys with more than CROWDED rows over several keys, so that no task holds them all.

    Such a key's rows are cut into parts, and every two parts meet under a key of their own.
    """
    crowded = keep(keyed.groupBy(F.col("key").alias("_key")).count().where(F.col("count") > CROWDED)
                   .select("_key", (F.ceil(F.col("count") * 2 / CROWDED)).cast("int").alias("parts")), "crowded-keys")
    part = F.pmod(F.xxhash64("bits", F.lit("part")), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != part)
    keys = F.transform(others, lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)))
    return keyed.join(crowded, F.col("key") == F.col("_key"), "left").select(
        "bits", "label", F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(keys)).alias("key"))


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``(child, parent)`` labels of linked rows of ``distinct(bits, label)``.

    At most one row per fingerprint and key leaves a task, however many pairs are close, and no
    task holds more than about CROWDED fingerprints of one key.
    """
    count = distinct.count()
    blocks = blocks_for(count, max_distance)
    keyed = distinct.select("bits", "label", F.explode(_keys(F.col("bits"), blocks, max_distance)).alias("key"))
    schema = pa.schema([("child", pa.int64()), ("parent", pa.int64())])

    def run(batches):
        held, size = [], 0

        def search():
            bits, label, _ = (np.concatenate(x) for x in zip(*held))
            child, parent = link_group(bits.view(np.uint64), label, max_distance)
            return pa.RecordBatch.from_arrays([pa.array(child), pa.array(parent)], schema=schema)

        for batch in batches:
            bits, label, key = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if held and size >= GROUP and len(key):
                # Close the group where its last key ends.
                ends = np.searchsorted(key, held[-1][2][-1], side="right")
                held.append((bits[:ends], label[:ends], key[:ends]))
                size += ends
                if ends == len(key):
                    continue
                yield search()
                held, size = [], 0
                bits, label, key = bits[ends:], label[ends:], key[ends:]
            starts = np.flatnonzero(np.diff(key)) + 1
            at = 0
            while len(key) - at >= GROUP and (cut := np.searchsorted(starts, at + GROUP)) < len(starts):
                held.append((bits[at:starts[cut]], label[at:starts[cut]], key[at:starts[cut]]))
                yield search()
                held, size, at = [], 0, starts[cut]
            if at < len(key):
                held.append((bits[at:], label[at:], key[at:]))
                size += len(key) - at
        if held:
            yield search()

    # A key cannot be crowded where the whole table has no more fingerprints than a crowded key.
    spread = _split_crowded(keyed) if count > CROWDED else keyed
    return (spread.repartition("key").sortWithinPartitions("key").select("bits", "label", "key")
            .mapInArrow(run, "child long, parent long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(id, bits, component)``: every document with its fingerprint and duplicate group.

    ``component`` is the smallest id reachable over links of at most ``max_distance`` (0 to 7)
    differing bits. Equal texts share a fingerprint and are collapsed before the search.
    Null and empty texts have fingerprint 0 and are linked like any other; rows that repeat an
    id are returned as often as they occur; a null id is never a group's name, and a group of
    null ids only has component null. An empty table gives no rows.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be from 0 to 7")
    named = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marked = keep(fingerprints(named, "id", "text", shingle_words), "fingerprints")
    distinct = keep(marked.groupBy("bits").agg(F.min("id").alias("label")), "distinct-fingerprints")
    found = connected_components(links(distinct.where("label is not null"), max_distance))
    grouped = (distinct.join(found, distinct.label == found.node, "left")
               .select(F.col("bits").alias("_bits"), F.coalesce("component", "label").alias("component")))
    return (marked.join(grouped, marked.bits == grouped._bits)
            .select("id", "bits", "component"))


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle_words: int = 4, max_distance: int = 4, stored: bool = False) -> DataFrame:
    """The documents with exactly one row of each duplicate group left, one with the smallest id.

    Columns are unchanged. Rows are told apart even if their ids are null or repeated; a null id
    is left only where the whole group has none. Texts meet the list of copies to remove, which is
    much shorter than the corpus; ``stored`` documents are read where they lie.
    """
    keyed = with_row_keys(documents, stored)
    key = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("name"), *ROW_KEY)
    marked = keep(fingerprints(keyed.withColumn("_key", key), "_key", text_column, shingle_words), "fingerprints")
    # Groups are found among the fingerprints themselves.
    distinct = keep(marked.select("bits", F.col("bits").alias("label")).distinct(), "distinct-fingerprints")
    found = connected_components(links(distinct, max_distance))
    grouped = marked.join(found, F.col("bits") == F.col("node"), "left").select(
        "id", F.coalesce("component", "bits").alias("group"))
    first = (grouped.groupBy(F.col("group").alias("_group")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
             .where("size > 1"))
    copies = keep(grouped.join(first, F.col("group") == F.col("_group")).where("id != first")
                  .select(*(F.col(f"id.{name}").alias(f"_copy{name}") for name in ROW_KEY)), "copies")
    return keyed.join(copies, [F.col(name) == F.col(f"_copy{name}") for name in ROW_KEY], "left_anti").select(*documents.columns)
