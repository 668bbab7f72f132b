"""Language identification with a string kernel.

Two texts are alike when they hold the same character runs: the kernel is the share of common
runs of one to four characters, presence only. A ridge regression per language against all
others is learned in the space of a few landmark texts (Nystrom approximation). As the kernel
is linear in the presence vectors, landmarks and regression fold into one matrix, and texts are
scored by multiplying batches of presence vectors with it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from daybook.llm.tables import map_groups

SLOTS_BITS = 14                       # character runs are hashed to 2^14 slots
RUNS = 4                              # longest run of characters
BLOCK = 1000                          # characters compared at a time; a text's score is its blocks' mean
ROWS = 64                             # blocks multiplied at a time
PARTS = 64                            # parts in which the labelled documents are first ranked
UNKNOWN = "und"
# Digits, punctuation and controls below 128 read as a space.
PLAIN = np.arange(128, dtype=np.uint32)
PLAIN[[c for c in range(128) if not chr(c).isalpha()]] = 32


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    weights: np.ndarray               # slots x languages


def presence(blocks: list[str]) -> np.ndarray:
    """A row per text: which slots its character runs fill, scaled to length one."""
    found = np.zeros((len(blocks), 1 << SLOTS_BITS), np.float32)
    codes = np.frombuffer("".join(blocks).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < 128, PLAIN[np.minimum(codes, 127)], codes)
    rows = np.repeat(np.arange(len(blocks)), [len(block) for block in blocks])
    runs = np.zeros(len(codes), np.uint32)
    for length in range(1, RUNS + 1):
        count = len(codes) - length + 1
        if count <= 0:
            break
        runs = runs[:count] * np.uint32(0x01000193) + codes[length - 1:] + np.uint32(length)
        slots = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS_BITS)
        whole = rows[:count] == rows[length - 1:]
        found[rows[:count][whole], slots[whole]] = 1
    size = np.sqrt(found.sum(axis=1, keepdims=True))
    return found / np.maximum(size, 1)


def train(texts: list[str], labels: list[str], landmarks: int = 48, ridge: float = 0.01) -> LanguageModel:
    """Fit on labelled texts; the first ``landmarks`` texts of each language are landmarks."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((1 << SLOTS_BITS, 0), np.float32))
    rows = presence([text.lower() for text in texts])
    chosen = [i for language in languages
              for i in [i for i, label in enumerate(labels) if label == language][:landmarks]]
    marks = rows[chosen]
    among, between = (marks @ marks.T).astype(np.float64), (rows @ marks.T).astype(np.float64)
    target = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    # Every language weighs the same, whatever its share of the sample.
    weight = np.array([1 / labels.count(label) for label in labels])[:, None] * len(labels) / len(languages)
    inner = between.T @ (between * weight) + ridge * len(labels) * among + 1e-6 * np.eye(len(chosen))
    solved = np.linalg.solve(inner, between.T @ (target * weight))
    return LanguageModel(languages, (marks.T @ solved).astype(np.float32))


def labelled_sample(documents: DataFrame, text_column: str, language_column: str, id_column: str,
                    per_language: int) -> list[tuple[str, str]]:
    """(text, language) of two windows, long and short, from up to ``per_language`` documents each.

    Documents are taken by the hashes of their id and text, so the same table gives the same
    sample; rows that repeat both count once. Only hashes are ranked, and every task passes on no
    more than ``per_language`` different ones of a language.
    """
    hashes = {"_order": F.xxhash64(F.col(id_column).cast("string")), "_content": F.xxhash64(text_column),
              "_language": F.col(language_column).cast("string")}
    usable = F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")
    labelled = documents.where(usable).select(*(value.alias(name) for name, value in hashes.items()))

    def first(df, *keys):
        rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("_order", "_content"))
        return df.withColumn("_rank", rank).where(F.col("_rank") <= per_language).select(*labelled.columns).distinct()

    # Ranked first in parts, so that a common language is not gathered from all tasks at once.
    picked = first(first(labelled, "_language", F.pmod("_order", F.lit(PARTS))), "_language")
    size = F.length(text_column)

    def window(length):
        start = F.pmod(F.col("_order"), F.greatest(F.lit(1), size - length + 1)) + 1
        return F.substring(F.col(text_column), start.cast("int"), F.lit(length))

    # The picked hashes are bounded by per_language for each language, so every task can hold them.
    rows = (documents.where(usable).select(text_column, *(value.alias(name) for name, value in hashes.items()))
            .join(F.broadcast(picked), list(hashes), "left_semi")
            .select(*hashes, window(BLOCK).alias("long"), window(60).alias("short")).distinct().collect())
    rows.sort(key=lambda row: (row["_order"], row["long"]))
    return [(row[name], row["_language"]) for name in ("long", "short") for row in rows if has_letter(row[name])]


def learn_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang", per_language: int = 300) -> LanguageModel:
    """A model from a sample of at most ``per_language`` labelled documents of each language."""
    sample = labelled_sample(documents, text_column, language_column, id_column, per_language)
    return train([text for text, _ in sample], [language for _, language in sample])


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """(language, score) of whole texts."""
    owners, blocks = [], []
    for number, text in enumerate(texts):
        if model.languages and has_letter(text):
            text = text.lower()
            for start in range(0, len(text), BLOCK):
                owners.append(number)
                blocks.append(text[start:start + BLOCK])
    total = np.zeros((len(texts), len(model.languages)))
    for at in range(0, len(blocks), ROWS):
        part = blocks[at:at + ROWS]
        lengths = np.array([len(block) for block in part])[:, None]
        np.add.at(total, owners[at:at + ROWS], presence(part) @ model.weights * lengths)
    sizes = np.bincount(owners, [len(block) for block in blocks], len(texts)) if blocks else np.zeros(len(texts))
    found = []
    for size, scores in zip(sizes, total):
        if not size:
            found.append((UNKNOWN, 0.0))
            continue
        best = int(scores.argmax())
        found.append((model.languages[best], float(np.clip((scores[best] / size + 1) / 2, 0, 1))))
    return found


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``(id, language, score)`` of every document, from its text alone.

    ``language`` is one that the model has learned, or ``und`` with score 0 for a null text,
    a text without a letter, or a model that has learned nothing. ``score`` is from 0 to 1.
    Repeated rows are identified each; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    named = documents.select(F.col(id_column).alias("id"))
    schema = StructType([*named.schema.fields, *StructType.fromDDL("language string, score double").fields])

    def compute(rows):
        found = identify([text for _, text in rows], shared.value)
        return [(row[0], *result) for row, result in zip(rows, found)]

    return map_groups(documents.select(id_column, text_column), compute, schema, rows=256)
