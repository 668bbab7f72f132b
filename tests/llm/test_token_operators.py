from __future__ import annotations

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm import alignment, queries, resampling, token_files
from daybook.llm.tables import keep

SCHEMA = "doc_id long, text string, id string, row string, pair string"
FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, name)
                        for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts with white space, control strings and characters that tokenizers treat specially.
ODD = [None, "", " ", "a ", "a  ", " a", "  a b", "a\nb c\n d", "x ▁y", "ｆull é   x", "<s> </s> <|endoftext|> <0x41>",
       "=" * 90 + " =", "\r\n ; \r a;\r b", "tab\t x", "a\x1c b\x1c  c", "日本語の文章です。 テスト", "😀😀 👨‍👩‍👧", "x  y　  z",
       "I'll see Wörter AND words, don't I?", "".join(chr(i) + " " * (i % 3) for i in range(1, 3000)), "word " * 20000]


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, text, "clash", "clash", "clash") for i, text in enumerate(texts)], SCHEMA)


def documents(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()


# Token files

def test_reading_forgets_the_words_remembered_for_writing():
    with open(WORDS, "rb") as file:
        token_files._pieces(file.read())
    assert token_files._pieces.cache_info().currsize and not list(token_files._read_documents(iter([])))
    assert not token_files._pieces.cache_info().currsize


def test_files_are_ordered_by_their_numbers_alone(spark):
    # Made-up names whose random part holds what looks like a file number.
    names = [f"part-{task:05d}-5be1a3f0-c123-4c55-c99a-c00000000001-c{number:03d}.txt" for task in (0, 2, 11) for number in (0, 1, 12)]
    files = spark.createDataFrame([(name,) for name in reversed(names)], "file string")
    assert [row[0] for row in files.orderBy(*token_files._place(F.col("file"))).collect()] == names
    assert files.select(*token_files._place(F.col("file"))).distinct().count() == len(names)


def test_numbers_of_every_length_survive_packing():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for size in range(len(numbers) + 1):
        control, data = token_files.pack(numbers[:size])
        assert len(control) == -(-size // 4)
        assert token_files.unpack(control, data, size).tolist() == numbers[:size].tolist()


def plain_ids(text):
    return Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("block_ids", [5, 1 << 18])
def test_token_files_hold_every_text_in_order(spark, tmp_path, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    rows = table(spark, ODD, first=-3).unionByName(table(spark, ["same", "same", "other"]))
    rows = rows.unionByName(table(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    token_files.write_token_files(rows.repartition(5), str(tmp_path), WORDS, end_id=2)
    found = token_files.token_starts(token_files.read_token_files(spark, str(tmp_path)), str(tmp_path)).collect()
    got = Counter((row["id"], row["n_tokens"], bytes(row["ids"])) for row in found)
    want = [(row["doc_id"], plain_ids(row["text"])) for row in rows.collect()]
    assert got == Counter((name, len(ids), np.array(ids, "<u4").tobytes()) for name, ids in want)
    place = 0
    for row in sorted(found, key=lambda row: row["start"]):
        assert row["start"] == place
        place += row["n_tokens"]
    order = [row["id"] for row in sorted(found, key=lambda row: row["start"])]
    assert order == sorted(order, key=lambda name: (name is not None, name))


def test_token_files_of_an_empty_table_and_damaged_blocks(spark, tmp_path):
    token_files.write_token_files(table(spark, []), str(tmp_path), WORDS, end_id=2)
    assert token_files.token_starts(token_files.read_token_files(spark, str(tmp_path)), str(tmp_path)).count() == 0
    block = token_files._block([np.array([1])], [np.array([1])], [np.array([9])])
    with pytest.raises(ValueError):
        list(token_files._read_blocks(memoryview(block + b"?????")))


def test_token_file_query(spark, data_dir):
    root, start, want = f"{data_dir}/sf0.001", 0, []
    for name, text in sorted(map(tuple, documents(spark, root))):
        ids = plain_ids(text)
        want.append((name, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.document_token_files(spark, root).collect())) == want


# Alignment

def plain_alignment(rows):
    """Groups, links and their counts worked out token by token."""
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    characters = alignment.byte_characters()

    def first_bytes(number):
        return bytes(characters[c] for c in first.id_to_token(number))

    def second_bytes(number):
        piece = second.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if second.is_byte(number) else piece.replace("▁", " ").encode()

    aligned, holders = [], Counter()
    for name, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [[first_bytes(n) for n in a], [second_bytes(n) for n in b]]
        if any(b"".join(part) != (" " + (text or "")).encode() for part in parts):
            a, b, parts = [], [], [[], []]
        ends = [np.cumsum([len(x) for x in part]).tolist() for part in parts]
        groups, at = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            upto = [x.index(cut) + 1 for x in ends]
            groups.append((a[at[0]:upto[0]], b[at[1]:upto[1]]))
            at = upto
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        holders.update(set(links))
        aligned.append((name, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), count in holders.items():
        best[x] = max(best[x], count)
    found = Counter()
    for name, n_a, n_b, groups, links in aligned:
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        found[name, n_a, n_b, len(groups), len(links), sum(holders[x] == best[x[0]] for x in links),
              sum(holders[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if groups else ""] += 1
    return found


def test_ranks_alone_encode_texts_but_not_very_long_words(monkeypatch):
    by_ranks, encode_text = [], alignment.encode_text
    monkeypatch.setattr(alignment, "encode_text", lambda encoding, text: by_ranks.append(text) or encode_text(encoding, text))
    with open(BYTES, "rb") as first, open(PIECES, "rb") as second:
        pair = alignment.Pair(first.read(), second.read())
    texts = ["Some words, " * 100, "", "unbroken" * 20_000, "some " + "unbroken" * 50, None, "a  b\n c "]
    ids, _, counts, _ = pair.encode(texts)
    assert by_ranks == [" " + texts[0], " " + texts[5]]
    plain = [Tokenizer.from_file(BYTES).encode(" " + text).ids if text else [] for text in texts]
    assert ids.tolist() == sum(plain, []) and counts.tolist() == [len(x) for x in plain]


@pytest.mark.parametrize("change", [{}, {"normalizer": {"type": "Lowercase"}}, {"merges": "reversed"}])
def test_tokenizers_that_ranks_do_not_describe_encode_texts_themselves(change):
    with open(BYTES, "rb") as file:
        settings = json.loads(file.read())
    if "merges" in change:
        settings["model"]["merges"].reverse()
    else:
        settings |= change
    tokenizer = Tokenizer.from_str(json.dumps(settings))
    assert alignment.merges_by_rank(tokenizer, settings) == (not change)
    characters, tokens = alignment.byte_characters(), [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        tokens[number] = bytes(characters[c] for c in token)
    encode = alignment.text_encoder(json.dumps(settings).encode(), tokens)
    for text in ("some words, and more of them than one piece holds", "Some Words"):
        # Texts that the tokenizer changes have no ids.
        want = [] if "normalizer" in change and text != text.lower() else tokenizer.encode(" " + text).ids
        assert encode(alignment.cut(text), " " + text).tolist() == want


def test_groups_follow_the_common_ends():
    first, second = alignment.group_tokens(np.array([2, 3, 6, 9]), np.array([1, 3, 4, 5, 9]))
    assert first.tolist() == [0, 0, 1, 1] and second.tolist() == [0, 0, 1, 1, 1]


@pytest.mark.parametrize("characters", [10, 2_000_000])
def test_alignment_matches_a_plain_one(spark, monkeypatch, characters):
    monkeypatch.setattr(alignment, "BUNDLE_CHARS", characters)
    rows = table(spark, ODD + ODD[3:9]).unionByName(table(spark, ["again", "again"]))
    got = Counter(map(tuple, alignment.align_tokens(rows.repartition(3), BYTES, PIECES).collect()))
    assert got == plain_alignment([(row["doc_id"], row["text"]) for row in rows.collect()])
    assert alignment.align_tokens(table(spark, []), BYTES, PIECES).count() == 0


def test_bundled_documents_stay_rows_of_their_own(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(alignment, "keep", lambda *given: kept.append(keep(*given)) or kept[-1])
    rows = table(spark, ["Some words here", "and there", "", None] * 25).coalesce(1)
    assert alignment.align_tokens(rows, BYTES, PIECES).count() == 100
    # One list of pairs, and no row that grows with the documents beside it.
    assert kept[0].count() == 100 and kept[0].where("size(pairs) > 0").count() == 1


def test_alignment_query(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = queries.aligned_tokens(spark, root)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, found.collect())) == plain_alignment(documents(spark, root))


# Resampling

def plain_resampling(rows, target, percent=10, min_words=20):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in word.findall(text)]

    documents = [(name, buckets(text)) for name, text in rows]
    source, wanted = Counter(b for _, x in documents for b in x), Counter(b for text in target for b in buckets(text))
    s, t = source.total() + 10_000, wanted.total() + 10_000
    scored = []
    for name, found in documents:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        scored.append((name, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((x for x in scored if x[1] >= min_words), key=lambda x: (-x[3], x[0]))
    ranks = {x[0]: rank + 1 for rank, x in enumerate(order[:percent * len(order) // 100])}
    return sorted((*x, ranks.get(x[0])) for x in scored)


def test_resampling_query(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = [row["text"] for row in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert sorted(map(tuple, queries.target_resampling(spark, root).collect())) == plain_resampling(
        documents(spark, root), target)


@pytest.mark.parametrize("few", [1, 100])
def test_cutoff_is_the_exact_kth_key(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "SCORES_AT_ONCE", 40)
    keys = spark.range(1000).select((F.col("id") * 37 % 11).alias("a"), (F.col("id") % 3).alias("b"), "id").repartition(7)
    ordered = sorted(map(tuple, keys.collect()))
    for k in (1, 2, 499, 500, 1000):
        assert resampling.kth_smallest(keys, k, few) == ordered[k - 1]


def test_resampling_of_odd_rows(spark):
    texts = [None, "", "?!", "target words"] + ["Some target words here"] * 6
    rows = table(spark, texts).unionByName(table(spark, texts[4:5]).withColumn("doc_id", F.lit(None).cast("long")))
    target = table(spark, ["target words", None])
    found = resampling.resample(rows, target, percent=50, min_words=1, longest=2).collect()
    assert len(found) == 11 and sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3, 4]
    assert {row["n_features"] for row in found} == {0, 3, 7}
    drawn, left = ([row["score"] for row in found if row["n_words"] and bool(row["rank"]) == side] for side in (True, False))
    assert min(drawn) >= max(left)
    assert resampling.resample(table(spark, []), target).count() == 0
    assert resampling.resample(rows, table(spark, [])).where("rank is not null").count() == 0
