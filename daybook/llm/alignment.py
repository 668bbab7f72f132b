"""Align two tokenizers' tokens, and weigh each alignment by how many documents share it.

Tokens of both tokenizers lie on the same bytes. Every token points to the token that overlaps it
and reaches farthest right; doubling these pointers leads every token to the last one of its
group, so all groups of a batch of documents are found in a few passes over arrays. Tokens of
one group are linked.

How many documents hold a pair of token ids is counted over the whole corpus. The pairs of a
bundle of documents are listed once for the bundle, and documents refer to them by their place in
that list; so what is shuffled is the different pairs of each bundle, not all links. Every document
stays a row of its own, and bundles meet their counts one at a time, so a task's memory does not
depend on how many bundles it has.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from daybook.llm.bpe import SPLIT_PATTERN, encode_text
from daybook.llm.pieces import ragged
from daybook.llm.tables import keep, text_groups

BUNDLE_CHARS = 2_000_000     # characters whose documents share a list of pairs
# Some words up to a space after another kind of character: no token of either tokenizer holds both.
PIECE = re.compile(r" .{30,}?\S(?= .)|.+", re.DOTALL)
LONG_PIECE = 300             # characters
NOTHING = np.zeros(0, np.uint32)
TOKEN_BITS = 20              # ids are below a million, so two fit into a 64-bit number


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, to that byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


def cut(text: str) -> list[str]:
    """Short pieces that tokenizers treat independently of each other; the spaces between them are left out."""
    return [piece[1:] for piece in PIECE.findall(" " + text)]


def merges_by_rank(tokenizer: Tokenizer, settings: dict) -> bool:
    """Whether ids alone say which tokens are merged first, and texts are split by SPLIT_PATTERN and not changed."""
    model, splitter = settings["model"], settings["pre_tokenizer"] or {}
    if (settings["normalizer"] or settings["truncation"] or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space", True) or not splitter.get("use_regex", True)
            or any(not token["special"] for token in settings["added_tokens"]) or model["type"] != "BPE"
            or any(model.get(name) for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))):
        return False
    vocabulary, last = model["vocab"], -1
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merged = vocabulary[left + right]
        if merged <= max(last, vocabulary[left], vocabulary[right]):
            return False
        last = merged
    # A token that its own characters do not lead to is never given, but would be by its rank.
    return byte_characters().keys() <= vocabulary.keys() and all(
        len(tokenizer.model.tokenize(token)) == 1 for token in tokenizer.get_vocab(with_added_tokens=False))


def text_encoder(file: bytes, tokens: list[bytes]) -> Callable[[list[str], str], np.ndarray]:
    """Gives ids by a byte-level BPE tokenizer for a text and its pieces, or none where their bytes are not the text's.

    Nearly all such tokenizers merge by rank. By ranks alone this is several times as fast, but takes
    time quadratic in the length of a word, so texts with very long ones are left to the tokenizer.
    """
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.encode_special_tokens = True
    encoding = None
    if merges_by_rank(tokenizer, json.loads(file)):
        ranks = {token: number for number, token in enumerate(tokens) if token}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(pieces: list[str], text: str) -> np.ndarray:
        if encoding and max(map(len, pieces)) <= LONG_PIECE:
            return encode_text(encoding, text)
        ids = [n for piece in pieces for n in tokenizer.encode(" " + piece, add_special_tokens=False).ids]
        return np.array(ids if b"".join(map(tokens.__getitem__, ids)) == text.encode() else [], np.uint32)

    return encode


class Pair:
    """Both tokenizers over whole texts, with the length and the text bytes of every token."""

    def __init__(self, byte_level: bytes, sentence_model: bytes):
        first = Tokenizer.from_buffer(byte_level)
        self.second = second = sentencepiece.SentencePieceProcessor(model_proto=sentence_model)
        characters = byte_characters()
        self.first_bytes = [b""] * first.get_vocab_size()
        for token, number in first.get_vocab(with_added_tokens=False).items():
            self.first_bytes[number] = bytes(characters[c] for c in token)
        self.second_bytes = [b"" if second.is_control(n) or second.is_unknown(n)
                             else bytes([int(second.id_to_piece(n)[3:-1], 16)]) if second.is_byte(n)
                             else second.id_to_piece(n).replace("▁", " ").encode()
                             for n in range(second.get_piece_size())]
        self.lengths = [np.fromiter(map(len, x), np.int64, len(x)) for x in (self.first_bytes, self.second_bytes)]
        self.encode_first = text_encoder(byte_level, self.first_bytes)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts by the first and the second tokenizer, and how many each text has of them."""
        cuts = [cut(text) if text else [] for text in texts]
        found = self.second.encode(list(chain.from_iterable(cuts)), num_threads=1)
        owner = np.repeat(np.arange(len(texts)), [len(pieces) for pieces in cuts])
        n_second = np.bincount(np.repeat(owner, [len(ids) for ids in found]), minlength=len(texts))
        found, first, second = chain.from_iterable(found), [], []
        for text, pieces, size in zip(texts, cuts, n_second.tolist()):
            ids, whole = list(islice(found, size)), " " + (text or "")
            same = b"".join(map(self.second_bytes.__getitem__, ids)) == whole.encode()
            first.append(self.encode_first(pieces, whole) if text and same else NOTHING)
            second.append(np.array(ids, np.uint32) if len(first[-1]) else NOTHING)
        return np.concatenate(first), np.concatenate(second), *(np.array([len(ids) for ids in x]) for x in (first, second))


@lru_cache(maxsize=2)
def load_pair(byte_level: bytes, sentence_model: bytes) -> Pair:
    return Pair(byte_level, sentence_model)


def group_tokens(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, numbered from 0 along the bytes, from both lists of end offsets.

    Tokens follow each other without gaps, and both lists end at the same offset.
    """
    n = len(first_ends)
    if not n:
        return first_ends, second_ends
    # How many tokens of each list end at or before every byte.
    first_before, second_before = (np.cumsum(np.bincount(x)) for x in (first_ends, second_ends))
    # The token of the other list that covers a token's last byte reaches at least as far right.
    right = np.concatenate([n + second_before[first_ends - 1], first_before[second_ends - 1]])
    ends = np.concatenate([first_ends, second_ends])
    # A token of the second list that nothing outreaches is the last one of its group.
    alone = np.flatnonzero(ends[right[n:]] == second_ends) + n
    right[alone] = alone
    while not np.array_equal(farther := right[right], right):
        right = farther
    groups = (np.cumsum(right == np.arange(len(right))) - 1)[right]
    return groups[:n], groups[n:]


def _times(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different (group, id), and how often each occurs."""
    both, times = np.unique(groups << TOKEN_BITS | ids, return_counts=True)
    return both >> TOKEN_BITS, both & (1 << TOKEN_BITS) - 1, times


def _links(groups: int, first: tuple, second: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of all links; tokens repeated in a group are multiplied, not listed."""
    (group, a, a_times), (second_group, b, b_times) = first, second
    held = np.bincount(second_group, minlength=groups)
    counts = held[group]
    at = np.repeat(np.arange(len(a)), counts)
    other = ragged((np.cumsum(held) - held)[group], counts)
    return group[at], a[at] << TOKEN_BITS | b[other], a_times[at] * b_times[other]


@lru_cache(maxsize=2)
def _names(first: int, second: int) -> list[str]:
    """Decimal ids with the sign that follows them: inside a group's list, or at its end."""
    return [f"{n}{sign}" for size, signs in ((first, ",|"), (second, ",;")) for sign in signs for n in range(size)]


def _digests(pair: Pair, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
             totals: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2``; nothing for a text without tokens."""
    n_a, n_b = len(pair.first_bytes), len(pair.second_bytes)
    last = [np.diff(group, append=-1) != 0 for group in (a_group, b_group)]
    codes = np.concatenate([a + last[0] * n_a, 2 * n_a + b + last[1] * n_b])
    # Before a token stand those of its own list and the other list's up to its group.
    a_upto, b_upto = (np.cumsum(np.bincount(group)) for group in (a_group, b_group))
    ordered = np.empty_like(codes)
    ordered[np.arange(len(a)) + np.concatenate([[0], b_upto])[a_group]] = codes[:len(a)]
    ordered[np.arange(len(b)) + a_upto[b_group]] = codes[len(a):]
    names, codes, at, found = _names(n_a, n_b), ordered.tolist(), 0, []
    for size in totals.tolist():
        text = "".join(map(names.__getitem__, codes[at:at + size]))[:-1]
        found.append(hashlib.sha256(text.encode()).hexdigest() if size else "")
        at += size
    return found


# ``pairs`` and ``holders`` are the bundle's and stand in its first document's row.
BUNDLED = ("bundle long, id long, n_first long, n_second long, n_groups long, digest string, places array<int>, "
           "times array<long>, pairs array<long>, holders array<long>")


def _bundle(pair: Pair, number: int, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """The rows of BUNDLED for texts that share a list of pairs."""
    a, b, n_first, n_second = pair.encode(texts)
    a_group, b_group = group_tokens(*(np.cumsum(length[ids]) for length, ids in zip(pair.lengths, (a, b))))
    groups = int(a_group[-1]) + 1 if len(a) else 0
    # A text's last token ends its last group, so groups never reach into the next text.
    owner = np.empty(groups, np.int64)
    owner[a_group] = np.repeat(np.arange(len(texts)), n_first)
    group, links, times = _links(groups, _times(a_group, a), _times(b_group, b))
    listed = pa.array(links).dictionary_encode()
    pairs, place = listed.dictionary.to_numpy(), listed.indices.to_numpy().astype(np.int64)
    held, which = np.unique(owner[group] * max(1, len(pairs)) + place, return_inverse=True)
    text, place = np.divmod(held, max(1, len(pairs)))
    by_text = np.cumsum(np.bincount(text, minlength=len(texts)))
    by_bundle = np.full(len(texts), len(pairs))

    def lists(ends: np.ndarray, values: np.ndarray, kind: type) -> pa.Array:
        return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values.astype(kind)))

    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(texts), number)), ids, pa.array(n_first), pa.array(n_second),
         pa.array(np.bincount(owner, minlength=len(texts))),
         pa.array(_digests(pair, a.astype(np.int64), b.astype(np.int64), a_group, b_group, n_first + n_second), pa.string()),
         lists(by_text, place, np.int32), lists(by_text, np.bincount(which, weights=times, minlength=len(held)), np.int64),
         lists(by_bundle, pairs, np.int64), lists(by_bundle, np.bincount(place, minlength=len(pairs)), np.int64)],
        names=[field.split()[0] for field in BUNDLED.split(", ")])


def _weigh(documents: pa.Table, weights: pa.Table) -> pa.Table:
    """A bundle's documents, and what the corpus says of its pairs, to one row per document."""
    at = weights["at"].to_numpy()
    counts, best = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    counts[at], best[at] = weights["count"].to_numpy(), weights["best"].to_numpy()
    places, times = (documents[name].combine_chunks() for name in ("places", "times"))
    ends = np.cumsum(places.value_lengths().to_numpy())
    place, times = places.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[ends], prepend=0)
            for x in (times, times * best[place], times * counts[place])]
    return pa.table([*(documents[name] for name in ("id", "n_first", "n_second", "n_groups")), *sums, documents["digest"]],
                    names=["id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(documents: DataFrame, byte_level_path: str, sentence_model_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id, n_first, n_second, n_groups, n_links, n_best, count_sum, groups_sha256)`` per document.

    A space and the text are encoded by a byte-level BPE tokenizer (first) and a sentence piece
    model (second). Offsets at which tokens of both end cut them into groups, and all tokens of a
    group are linked with each other. ``count_sum`` adds up over the links how many documents of
    the corpus link their two ids; ``n_best`` counts the links for which no other partner of the
    first id is linked in more documents. Texts that are null, empty or not returned unchanged by
    both tokenizers have no tokens. Rows that repeat an id count as documents of their own, and an
    empty table gives no rows.
    """
    spark = documents.sparkSession
    with open(byte_level_path, "rb") as first, open(sentence_model_path, "rb") as second:
        models = spark.sparkContext.broadcast((first.read(), second.read()))

    def bundle(batches):
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(text_groups(batches, BUNDLE_CHARS), first):
            yield _bundle(load_pair(*models.value), number, ids, texts)

    texts = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    bundled = keep(texts.mapInArrow(bundle, BUNDLED), "token-bundles")
    pairs = bundled.select("bundle", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "x")).select(
        "bundle", "at", F.col("x.pairs").alias("pair"), "x.holders")
    counted = (pairs.groupBy("pair").agg(F.sum("holders").alias("count"))
               .withColumn("token", F.shiftright("pair", TOKEN_BITS)))
    # A token has at most as many partners as the second tokenizer has ids.
    most = counted.groupBy(F.col("token").alias("_token")).agg(F.max("count").alias("most"))
    judged = counted.join(most, F.col("token") == F.col("_token")).select(
        F.col("pair").alias("_pair"), "count", (F.col("count") == F.col("most")).alias("best"))
    weights = pairs.join(judged, F.col("pair") == F.col("_pair")).select(
        F.col("bundle").alias("_bundle"), "at", "count", "best")
    return (bundled.drop("pairs", "holders").groupBy("bundle").cogroup(weights.groupBy("_bundle"))
            .applyInArrow(_weigh, "id long, n_first long, n_second long, n_groups long, n_links long, n_best long, "
                                  "count_sum long, groups_sha256 string"))
