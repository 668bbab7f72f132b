from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from pyspark.sql import functions as F

from daybook.llm import simhash
from daybook.llm.components import connected_components

SCHEMA = "doc_id long, text string, bits string, component string"


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(bits: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= distance and root[b] < root[a]:
                    root[a] = root[b]
                    changed = True
    return root


def test_bit_planes_find_exactly_the_pairs_within_every_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(40)]
    for value in values[:20]:
        for flips in range(1, 9):
            values.append(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    array = np.array(values, np.uint64)
    for distance in range(8):
        query, lane = simhash.within(array, simhash.bit_planes(array), distance)
        found = {(q, x) for q, x in zip(query.tolist(), lane.tolist()) if x < len(values)}
        assert found == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values)
                         if (a ^ b).bit_count() <= distance}


def test_dense_and_sparse_groups_keep_their_components():
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    values = {centre} | {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for _ in range(600)}
    values |= {rng.getrandbits(64) for _ in range(100)}
    array = np.array(sorted(values), np.uint64)
    labels = np.array(rng.sample(range(10_000), len(array)))
    child, parent = simhash.link_group(array, labels, 4)
    root = {int(label): int(label) for label in labels} | dict(zip(child.tolist(), parent.tolist()))
    want = smallest_reachable(dict(zip(labels.tolist(), array.tolist())), 4)
    assert root == want


def test_near_duplicates_match_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts = [None, "", " \n\t", "One", "one", "a b c", "é É", *base, *base[:4], "x " * 30_000]
    for text in base[:6]:
        for _ in range(4):
            changed = text.split()
            changed[rng.randrange(len(changed))] = "other"
            texts.append(" ".join(changed))
    rows = [(number * 3, text, "clash", "clash") for number, text in enumerate(texts)]
    found = {r["id"]: (r["bits"] % (1 << 64), r["component"])
             for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    bits = {row[0]: plain_fingerprint(row[1]) for row in rows}
    want = smallest_reachable(bits, 4)
    assert found == {i: (bits[i], want[i]) for i in bits}
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert kept.columns == ["doc_id", "text", "bits", "component"]


def test_crowded_keys_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 20)
    rng = random.Random(4)
    centres = [rng.getrandbits(63) for _ in range(3)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(40), rng.randint(0, 9))) for c in centres for _ in range(150)})
    distinct = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "bits long, label long")
    root = {r["node"]: r["component"] for r in connected_components(simhash.links(distinct, 4)).collect()}
    assert {i: root.get(i, i) for i in range(len(values))} == smallest_reachable(dict(enumerate(values)), 4)
    keyed = distinct.withColumn("key", F.lit(7).cast("long"))
    sizes = [r["count"] for r in simhash._split_crowded(keyed).groupBy("key").count().collect()]
    assert len(sizes) > 100 and max(sizes) < 50


def test_empty_table_and_repeated_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(5, "a b c d e", "", ""), (5, "a b c d e", "", ""), (None, "z", "", "")], SCHEMA)
    found = simhash.near_duplicates(twice).select("id", "component").collect()
    assert sorted(map(tuple, found), key=str) == [(5, 5), (5, 5), (None, None)]


def test_more_parts_are_used_as_fingerprints_grow():
    assert simhash.blocks_for(1000, 4) == 5
    assert simhash.blocks_for(10 ** 9, 4) > 5
