"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Every document becomes a vector of transformed text statistics. Location and scatter of each
(language, source) come from a minimum-covariance-determinant estimate, which the junk in a
source cannot pull towards itself; documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructField, StructType

from daybook.llm.tables import keep, map_rows

SPACE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))   # UTF-8 bytes that do not begin a character
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
# The vector's entries as SQL, each with the spread that is never counted as unusual: statistics that
# are nearly constant in clean text would otherwise reject harmless differences.
FEATURES = {
    "word_length": ("ln(word_chars / greatest(n_words, 1))", 0.06),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.05),
    "capitals": ("sqrt(n_capitals / greatest(word_chars, 1))", 0.08),
    "dup_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.15),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.12),
}
P = len(FEATURES)
FLOOR = np.diag([spread ** 2 for _, spread in FEATURES.values()])
PAIRS = [(i, j) for i in range(P) for j in range(i, P)]
INLIER = 12.83       # 0.975 quantile of chi-squared with 5 degrees of freedom
BLOCK_ROWS = 2000    # rows per first estimate; larger groups are dealt into blocks of about this size


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The counts named in STATISTICS. Words are runs without ASCII white space.

    ``n_repeat_words`` counts words inside three-word windows that occur at least twice, first
    occurrence included; ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        known: dict[bytes, int] = {}
        ids = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
        pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
        twice = times[window] > 1
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift:len(words) - 2 + shift] |= twice
        repeated = int(inside.sum())
    return (len(words), len(text.translate(None, SPACE + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), len(text) - len(text.translate(None, CAPITALS)))


def minimum_covariance(rows: np.ndarray, starts: int = 12, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and scatter of the half of ``rows`` whose covariance has the least determinant.

    Each random start is improved by concentration steps, which take the rows nearest to the
    current estimate; the best three are carried on until they no longer change.
    """
    n = len(rows)
    half = (n + P + 1) // 2
    random = np.random.default_rng(seed)

    def estimate(chosen):
        part = rows[chosen]
        return part.mean(axis=0), np.cov(part, rowvar=False, bias=True) + FLOOR

    def concentrate(chosen):
        centre, scatter = estimate(chosen)
        away = rows - centre
        distance = np.einsum("ij,ij->i", away @ np.linalg.inv(scatter), away)
        return np.sort(np.argpartition(distance, half - 1)[:half])

    tried = []
    for _ in range(starts):
        chosen = concentrate(concentrate(random.choice(n, P + 1, replace=False)))
        tried.append((np.linalg.det(estimate(chosen)[1]), chosen))
    best = None
    for _, chosen in sorted(tried, key=lambda x: x[0])[:3]:
        for _ in range(30):
            after = concentrate(chosen)
            if np.array_equal(after, chosen):
                break
            chosen = after
        centre, scatter = estimate(chosen)
        if best is None or np.linalg.det(scatter) < best[0]:
            best = np.linalg.det(scatter), centre, scatter
    return best[1], best[2]


def document_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``(id, lang, source, *STATISTICS)`` of every whole text; null texts count as empty."""
    named = documents.select(F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("lang"),
                             F.col(source_column).cast("string").alias("source"))
    fields = ", ".join(f"{name} long" for name in STATISTICS)
    schema = StructType(named.schema.fields + StructType.fromDDL(fields).fields)
    selected = documents.select(id_column, F.col(language_column).cast("string").alias("_lang"),
                                F.col(source_column).cast("string").alias("_source"),
                                F.col(text_column).cast("binary").alias("_text"))
    return map_rows(selected, lambda row: (*row[:3], *text_statistics(row[3])), schema)


def _name(*columns: str):
    """A text that tells groups apart, nulls included."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _inverse(estimates: DataFrame) -> DataFrame:
    """``(pool, centre, scatter)`` to ``(pool, centre, weights)``, the inverse's upper half."""
    def compute(row):
        scatter = np.zeros((P, P))
        for value, (i, j) in zip(row[2], PAIRS):
            scatter[i, j] = scatter[j, i] = value
        inverse = np.linalg.inv(scatter)
        return row[0], row[1], [float(inverse[i, j] * (1 + (i != j))) for i, j in PAIRS]

    return map_rows(estimates.select("pool", "centre", "scatter"), compute,
                    "near string, centre array<double>, weights array<double>")


def _distance():
    """Squared Mahalanobis distance of the row's vector from its pool's centre."""
    away = [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    return sum((F.col("weights")[k] * away[i] * away[j] for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))


def quality_verdicts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     language_column: str = "lang", source_column: str = "source", min_words: int = 50,
                     max_repeat_percent: int = 50, min_rows: int = 60, max_distance: float = 30.0) -> DataFrame:
    """Statistics of every document, with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent
    of them in repeated windows. The others are ``kept`` if their squared robust distance from
    their language and source is at most ``max_distance``. Sources with fewer than ``min_rows``
    such documents are pooled by language, and languages that are still smaller with each other;
    if even these are too few, none of them is rejected, and the distance is null. Null languages
    and sources are groups like any other. Repeated rows are judged each; an empty table gives no rows.
    """
    marked = keep(document_statistics(documents, id_column, text_column, language_column, source_column)
                  .withColumn("base_failed", _base_failed(min_words, max_repeat_percent)), "text-statistics")
    return _judge(marked, _estimates(marked, min_rows), max_distance).select(
        "id", "lang", "source", *STATISTICS, "base_failed", "distance", "kept")


def _base_failed(min_words: int, max_repeat_percent: int):
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _vector():
    return {name: F.expr(formula) for name, (formula, _) in FEATURES.items()}


def _judge(marked: DataFrame, estimates: DataFrame, max_distance: float) -> DataFrame:
    """Rows with statistics and ``base_failed``, and their ``distance`` and ``kept``."""
    return (marked.withColumns(_vector()).join(estimates, _name("lang", "source") == F.col("_group"), "left")
            .withColumn("distance", F.when(~F.col("base_failed"), _distance()))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)))


def _estimates(marked: DataFrame, min_rows: int) -> DataFrame:
    """``(_group, centre, weights)`` of every language and source that has an estimate.

    A first one is made on blocks of about 2000 rows, so a source with a third of all documents is
    worked on by many tasks; their mean then weighs all documents of the group in or out, and the
    final centre and scatter are taken over all that are in.
    """
    ready = marked.where("not base_failed").withColumns(_vector())
    small = F.sum(F.when(F.col("count") < min_rows, F.col("count"))).over(Window.partitionBy("lang"))
    pool = (F.when(F.col("count") >= min_rows, _name("lang", "source")).when(small >= min_rows, _name("lang"))
            .otherwise("small languages"))
    by_source = ready.groupBy("lang", "source").count().select(
        _name("lang", "source").alias("group"), pool.alias("pool"), "count")
    sizes = by_source.groupBy("pool").agg(F.sum("count").alias("rows")).where(F.col("rows") >= min_rows)
    pools = keep(by_source.select("group", "pool").join(sizes, "pool"), "quality-pools")

    def pooled(df):
        return df.withColumn("group", _name("lang", "source")).join(pools, "group")

    blocks = F.pmod(F.xxhash64("id", "word_chars"), F.greatest(F.lit(1), F.round(F.col("rows") / BLOCK_ROWS).cast("long")))

    def first(table):
        rows = np.stack([table[name].to_numpy() for name in FEATURES], axis=1)
        if len(rows) < 4 * P:
            return pa.table({"pool": table["pool"][:0], "n": pa.array([], pa.int64()),
                             **{f"v{i}": pa.array([], pa.float64()) for i in range(P + len(PAIRS))}})
        centre, scatter = minimum_covariance(rows)
        values = [*centre, *(scatter[i, j] for i, j in PAIRS)]
        return pa.table({"pool": table["pool"][:1], "n": pa.array([len(rows)], pa.int64()),
                         **{f"v{i}": pa.array([float(v)], pa.float64()) for i, v in enumerate(values)}})

    size = P + len(PAIRS)
    raw = (pooled(ready).select("pool", blocks.alias("block"), *FEATURES).groupBy("pool", "block")
           .applyInArrow(first, "pool string, n long, " + ", ".join(f"v{i} double" for i in range(size)))
           .groupBy("pool").agg(*(F.sum(F.col(f"v{i}") * F.col("n") / 1.0).alias(f"v{i}") for i in range(size)),
                                F.sum("n").alias("n")))
    start = raw.select("pool", F.array(*(F.col(f"v{i}") / F.col("n") for i in range(P))).alias("centre"),
                       F.array(*(F.col(f"v{i}") / F.col("n") for i in range(P, size))).alias("scatter"))
    start = keep(_inverse(start), "first-estimates")

    inside = pooled(ready).join(start, F.col("pool") == F.col("near")).where(_distance() <= INLIER)
    names = list(FEATURES)
    sums = inside.groupBy("pool").agg(
        F.count(F.lit(1)).alias("n"), *(F.avg(name).alias(f"m{i}") for i, name in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c{k}") for k, (i, j) in enumerate(PAIRS)))
    final = sums.select("pool", F.array(*(F.col(f"m{i}") for i in range(P))).alias("centre"),
                        F.array(*(F.col(f"c{k}") + float(FLOOR[i, j]) for k, (i, j) in enumerate(PAIRS))).alias("scatter"))
    return keep(pools.join(_inverse(final), F.col("pool") == F.col("near"))
                .select(F.col("group").alias("_group"), "centre", "weights"), "final-estimates")


def without_low_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        language_column: str = "lang", source_column: str = "source", min_words: int = 50,
                        max_repeat_percent: int = 50, min_rows: int = 60, max_distance: float = 30.0) -> DataFrame:
    """The documents that :func:`quality_verdicts` keeps, with their columns unchanged.

    Every row is judged by itself, whether its id is null, repeated or neither. Texts are read
    twice, once for the estimates and once to be judged by them, and never leave their task.
    """
    failed = _base_failed(min_words, max_repeat_percent)
    marked = keep(document_statistics(documents, id_column, text_column, language_column, source_column)
                  .withColumn("base_failed", failed), "text-statistics")
    names, at = documents.columns, documents.columns.index(text_column)
    row = StructType(documents.schema.fields)

    def measure(batches):
        for batch in batches:
            texts = batch.column(0).field(at)
            found = [text_statistics(text.as_py().encode() if text.is_valid else None) for text in texts]
            columns = zip(*found) if found else [[] for _ in STATISTICS]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["row", "lang", "source", *STATISTICS])

    # The row travels as one value, so that its columns clash with no others.
    schema = StructType([StructField("row", row), *StructType.fromDDL(
        "lang string, source string, " + ", ".join(f"{name} long" for name in STATISTICS)).fields])
    measured = documents.select(F.struct(*(documents[name] for name in names)).alias("row"),
                                F.col(language_column).cast("string").alias("lang"),
                                F.col(source_column).cast("string").alias("source")).mapInArrow(measure, schema)
    return (_judge(measured.withColumn("base_failed", failed), _estimates(marked, min_rows), max_distance)
            .where("kept").select("row.*"))
