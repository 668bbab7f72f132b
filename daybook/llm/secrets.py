"""Secret scans: credentials in whole texts, told apart by how many owners share them.

A credential that many owners or many repositories have is an example copied from documentation;
one that stays with its owner, in the format of a real one, is probably live. Candidates are compared over the
whole corpus by hash, so no secret leaves its document. Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from daybook.llm.tables import ROW_KEY, keep, with_row_keys

# A private key from its first line through its last. Where the last line is missing, the key ends with its
# lines of base64, which may follow headers and stand between quotes or escaped line ends.
GAP = r"""(?:\\[rn]|[\s"',+>|#*])"""
PRIVATE_KEY = (r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:"
               r"(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
               rf"|(?:{GAP}*+[A-Za-z-]+:\x20[^\n\\]*+)*+(?:{GAP}*+[A-Za-z0-9+/=]{{40,}}+)++(?:{GAP}++[A-Za-z0-9+/]++=*+(?![^\s\\\"']))?"
               rf"|{GAP}++[A-Za-z0-9+/]{{16,}}+=*+)")

# Kind, pattern, the group with the secret itself, and that group's least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    # Tokens with a vendor's prefix, signed web tokens and private keys.
    ("format", r"gh[opsur]_[A-Za-z0-9]{30,}|glpat-[A-Za-z0-9_-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}"
               r"|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{16,}"
               r"|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"
               r"|" + PRIVATE_KEY, 0, 10),
)
# Values that are written for the reader and never work. Real private keys hold long runs of A and /, and may be indented.
PLACEHOLDER = (r"(?i)example|sample|changeme|placeholder|dummy|your[_-]|([^a/\s])\1{7}"
               r"|^(?!-----BEGIN ).*(?:a{8}|/{8})")
BLOCK = 256     # matches whose lengths are added up together
MASK = "[secret]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, length: total + length)


def _ends(lengths: Column) -> Column:
    """Running sums of an array. Blocks keep the work far below the square of its length."""
    def within(blocks):
        return F.transform(lengths, lambda _, i: _total(F.slice(blocks, 1, F.floor(i / BLOCK).cast("int")))
                           + _total(F.slice(lengths, (F.floor(i / BLOCK) * BLOCK + 1).cast("int"), i % BLOCK + 1)))

    last = F.floor((F.size(lengths) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: _total(F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK))))
    return _let(blocks, within)


def _matches(text: Column, rank: int) -> Column:
    """``array<struct<start,rank,end,value>>`` of one kind, leftmost and non-overlapping."""
    kind, pattern, group, shortest = PATTERNS[rank]
    parts = F.struct(F.split(text, pattern, -1).alias("between"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def place(part):
        lengths = F.transform(part["whole"], lambda whole, i: (F.length(whole) + F.length(F.get(part["between"], i))).cast("long"))
        return _let(lengths, lambda lengths: _let(_ends(lengths), lambda ends: F.transform(
            part["whole"], lambda whole, i: F.struct(
                (F.get(ends, i) - F.length(whole)).alias("start"), F.lit(rank).alias("rank"),
                F.get(ends, i).alias("end"), F.get(part["value"], i).alias("value")))))

    found = F.filter(_let(parts, place), lambda match: F.length(match["value"]) >= shortest)
    return F.when(text.rlike(pattern), found)


def secrets_in(text: Column) -> Column:
    """All matches of PATTERNS in a text, by start and then by kind; offsets are code points."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,value:string>>")
    return F.array_sort(F.concat(*(F.coalesce(_matches(text, rank), none) for rank in range(len(PATTERNS)))))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 owner_column: str = "source", repository_column: str = "doc_id",
                 max_owners: int = 2, max_repositories: int = 25) -> DataFrame:
    """``(id, spans, n_live, n_shared)`` per document.

    ``spans`` is ``array<struct<start,kind,end,hash,owners,repositories,live>>``: where each
    secret stands, the hash of its value, how many owners and repositories of the whole corpus
    have it, and whether it looks live: at most ``max_owners`` and ``max_repositories`` have it and it
    is no placeholder.
    Null texts have no spans; a null owner or repository counts as one; repeated rows are
    scanned each; an empty table gives no rows. Counts combine before each shuffle, so a value
    that a third of the documents hold is a few partial counts.
    """
    hashed = F.transform(secrets_in(F.col(text_column)), lambda m: F.struct(
        m["start"].alias("start"), m["rank"].alias("rank"), m["end"].alias("end"),
        F.sha2(m["value"], 256).alias("hash"), (~m["value"].rlike(PLACEHOLDER)).alias("real")))
    # The row number tells repeated rows apart; it is fixed once the table is written.
    scanned = keep(documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                                    F.col(owner_column).alias("owner"), F.col(repository_column).alias("repository"),
                                    hashed.alias("found")), "secret-candidates")
    single = scanned.select("row", "owner", "repository", F.explode("found").alias("m")).select(
        "row", "owner", "repository", "m.*")
    owned = (single.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
             .groupBy("hash", "owner").agg(F.count("one").alias("repositories"))
             .groupBy(F.col("hash").alias("_hash")).agg(F.count(F.lit(1)).alias("owners"),
                                                        F.sum("repositories").alias("repositories")))
    kind = F.element_at(F.array(*(F.lit(name) for name, *_ in PATTERNS)), F.col("rank") + 1)
    judged = (single.drop("repository").join(owned, F.col("hash") == F.col("_hash"))
              .groupBy(F.col("row").alias("_row")).agg(F.array_sort(F.collect_list(F.struct(
                  "start", "rank", "end", kind.alias("kind"), "hash", "owners", "repositories",
                  (F.col("real") & (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
                  .alias("live")))).alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    spans = F.coalesce("spans", none)
    return (scanned.select("row", "id").join(judged, F.col("row") == F.col("_row"), "left")
            .select("id", spans.alias("spans"),
                    F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
                    F.size(F.filter(spans, lambda s: ~s["live"])).cast("long").alias("n_shared")))


def span_list(spans: Column, base_only: bool = False) -> Column:
    """``kind:start:end`` of spans, joined by commas."""
    if base_only:
        spans = F.filter(spans, lambda s: s["kind"] != "format")
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_live_secrets(documents: DataFrame, text_column: str = "text", stored: bool = False, **options) -> DataFrame:
    """The documents with every live-looking secret replaced by ``[secret]``; examples stay.

    All columns and rows are kept, and rows with null or repeated ids are masked like any other.
    Longer values go first, so that one inside another leaves no rest. ``stored`` documents are
    read where they lie.
    """
    keyed = with_row_keys(documents, stored)
    live = keep(find_secrets(keyed.withColumn("_key", F.struct(*ROW_KEY)), "_key", text_column, **options).where("n_live > 0")
                .select(*(F.col(f"id.{name}").alias(f"_live{name}") for name in ROW_KEY),
                        F.transform(F.filter("spans", lambda s: s["live"]), lambda s: s["hash"]).alias("_hashes")),
                "live-secrets")
    values = F.array_distinct(F.transform(secrets_in(F.col(text_column)), lambda m: F.struct(
        (-F.length(m["value"])).alias("order"), m["value"].alias("value"))))
    chosen = F.array_sort(F.filter(values, lambda v: F.array_contains(F.col("_hashes"), F.sha2(v["value"], 256))))
    masked = F.aggregate(chosen, F.col(text_column), lambda text, v: F.replace(text, v["value"], F.lit(MASK)))
    # Only texts in which a pattern matches at all are moved to meet their secrets.
    suspect = F.lit(False)
    for _, pattern, *_ in PATTERNS:
        suspect = suspect | F.coalesce(F.col(text_column), F.lit("")).rlike(pattern)
    suspects = (keyed.where(suspect).join(live, [F.col(name) == F.col(f"_live{name}") for name in ROW_KEY], "left")
                .withColumn(text_column, F.when(F.col("_hashes").isNull(), F.col(text_column)).otherwise(masked)))
    return keyed.where(~suspect).select(*documents.columns).unionByName(suspects.select(*documents.columns))
