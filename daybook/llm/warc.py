"""Web archives: a deterministic sharded WARC writer, and a reader for what it wrote.

Records are sorted into ranges of page ids; each range is rolled into files by compressed size,
so the same pages always give the same files. Every record is a gzip member of its own. Files
are written below a temporary name, renamed when all are complete, and count only once a
manifest lists them. All file access goes through Spark's file systems.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.llm.tables import keep, map_rows

SMALLEST_REVISIT = 1000                  # payloads under this many bytes are always stored
NAMES = uuid.UUID("8f3c1f3e-4d0b-5f5e-9a55-6f0f7a2f5d10")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An empty gzip member: what the text writer puts between records, and what adds nothing.
BETWEEN = gzip.compress(b"", mtime=0)
READ_BYTES = 65536
MANIFEST = "manifest.jsonl"


def record_id(page_id: int | None, payload_sha1: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMES, f'{page_id}:{payload_sha1}')}>"


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes | None, length: int, sha1: str,
                 refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``payload`` is None for a revisit of page ``refers_to``."""
    block = HTTP.format(length).encode() + (payload or b"")
    headers = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "urn:unknown"),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if page_id is None else str(page_id),
        "Payload-Length": str(length),
    }
    if payload is None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to, sha1),
                    "Refers-To-Page-ID": str(refers_to)}
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of a compressed archive, one member at a time."""
    view, at = memoryview(archive), 0
    while at < len(view):
        member, pieces = zlib.decompressobj(wbits=31), []
        while not member.eof:
            part = view[at:at + READ_BYTES]
            if not len(part):
                raise ValueError("the archive ends inside a record")
            pieces.append(member.decompress(part))
            at += len(part) - len(member.unused_data)
        record = b"".join(pieces)
        if not record:
            continue
        head, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block = rest[:int(headers["Content-Length"])]
        if version != "WARC/1.1" or rest[len(block):] != b"\r\n\r\n" or _digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
        yield headers, block


def _ranges(sizes: DataFrame, shard_bytes: int, parts: int = 16384) -> list[int]:
    """First ids of the shards, from exact payload sums over id intervals.

    Unlike sampled range partitioning this gives the same shards on every run. Intervals that
    hold more than a shard are divided again, however unevenly the ids lie; what reaches the
    driver is bounded by ``parts`` and a few sums per shard.
    """
    known = sizes.where("page_id is not null").select("page_id", "length")
    low, high = known.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return []
    # Intervals to divide: first id, width of a part, and how far the last id is from the first.
    open_intervals, closed = [(low, (high - low) // parts + 1, high - low)], []
    while open_intervals:
        firsts = np.array([first for first, *_ in open_intervals], np.int64)
        widths, reach = (np.array([interval[at] for interval in open_intervals], np.uint64) for at in (1, 2))

        def add_up(batches, firsts=firsts, widths=widths, reach=reach):
            for batch in batches:
                ids, lengths = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                own = np.searchsorted(firsts, ids, "right") - 1
                ids, lengths, own = ids[own >= 0], lengths[own >= 0], own[own >= 0]
                # Unsigned, as ids may lie further apart than a signed number can say.
                offset = ids.view(np.uint64) - firsts[own].view(np.uint64)
                inside = offset <= reach[own]
                if not inside.any():
                    continue
                part = (offset // widths[own]).astype(np.int64)
                places, which = np.unique(np.stack([own, part])[:, inside], axis=1, return_inverse=True)
                total = np.zeros(places.shape[1], np.int64)
                np.add.at(total, which.reshape(-1), lengths[inside])
                yield pa.RecordBatch.from_arrays([pa.array(places[0]), pa.array(places[1]), pa.array(total)],
                                                 names=["interval", "part", "bytes"])

        sums = (known.mapInArrow(add_up, "interval long, part long, bytes long")
                .groupBy("interval", "part").agg(F.sum("bytes").alias("bytes")).collect())
        heavy = [row for row in sums if row["bytes"] > shard_bytes and widths[row["interval"]] > 1]
        divided, again = {(row["interval"], row["part"]) for row in heavy}, []
        for interval, part, size in sums:
            first, width, last = open_intervals[interval]
            if (interval, part) in divided:
                finer = max(parts // len(heavy), 4 * (size // shard_bytes + 1))
                again.append((first + part * width, (width - 1) // finer + 1, min(width - 1, last - part * width)))
            else:
                closed.append((first + part * width, size))
        open_intervals = sorted(again)
    starts, filled = [], 0
    for first, size in sorted(closed):
        if filled and filled + size > shard_bytes:
            starts.append(first)
            filled = 0
        filled += size
    return starts


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", archive_bytes: int = 32_000_000, shard_bytes: int = 64_000_000,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into new archives below ``path``, a folder that has none yet.

    Of pages with equal payloads of at least 1000 bytes the one with the largest id is stored
    and the others become revisits of it. A file is closed once it holds ``archive_bytes``.
    Null payloads are empty; repeated rows each get a record; an empty table gives an empty
    manifest; other columns are not written.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    source = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                          payload.alias("payload"), F.sha1(payload).alias("sha1"))
    sizes = keep(source.select("page_id", F.octet_length("payload").cast("long").alias("length"),
                               F.when(F.octet_length("payload") >= SMALLEST_REVISIT, F.col("sha1")).alias("same")),
                 "payload-sizes")
    originals = (sizes.where("same is not null").groupBy(F.col("same").alias("_same"))
                 .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    revisits = keep(sizes.join(originals, F.col("same") == F.col("_same")).where("page_id < refers_to")
                    .select(F.col("page_id").alias("_page_id"), "_same", "refers_to").distinct(), "revisits")
    starts = _ranges(sizes, shard_bytes)

    def compress(row):
        page_id, url, data, length, sha1, refers_to = row
        record = build_record(page_id, url, data, length, sha1, refers_to, date)
        shard = bisect_right(starts, page_id) if page_id is not None else 0
        return shard, page_id, gzip.compress(record, 6, mtime=0)

    # By id and content: of pages that share an id, each keeps its own payload.
    same_page = (F.col("page_id") == F.col("_page_id")) & (F.col("sha1") == F.col("_same"))
    described = source.join(revisits, same_page, "left").select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        F.octet_length("payload").cast("long"), "sha1", "refers_to")
    members = (map_rows(described, compress, "shard long, page_id long, member binary", rows=256)
               .repartition("shard").sortWithinPartitions("shard", "page_id", "member"))

    def roll(batches):
        shard, number, size = None, 0, 0
        for batch in batches:
            names = []
            for owner, length in zip(batch.column(0).to_pylist(), pc.binary_length(batch.column(2)).to_pylist()):
                if owner != shard:
                    shard, number, size = owner, 0, 0
                elif size + length > archive_bytes:
                    number, size = number + 1, 0
                size += length
                names.append(f"{shard:06d}-{number:05d}")
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), batch.column(1), batch.column(2)],
                                             names=["archive", "page_id", "member"])

    hidden = f"{path}/_writing-{uuid.uuid4().hex}"
    (members.mapInArrow(roll, "archive string, page_id long, member binary")
     .sortWithinPartitions("archive", "page_id", "member")
     .select("archive", F.col("member").cast("string").alias("value"))
     .write.partitionBy("archive").option("encoding", "ISO-8859-1").option("lineSep", BETWEEN.decode("latin-1"))
     .text(hidden))
    _commit(spark, hidden, path)


def _commit(spark: SparkSession, hidden: str, path: str) -> None:
    """Rename the finished files and publish them with a manifest; only file names pass through here."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    lines = []
    for folder in sorted(files.listStatus(hadoop.Path(hidden)), key=lambda f: f.getPath().getName()):
        if not folder.isDirectory():
            continue
        name = folder.getPath().getName().removeprefix("archive=") + ".warc.gz"
        parts = [part for part in files.listStatus(folder.getPath()) if part.getPath().getName().startswith("part-")]
        if len(parts) != 1 or not files.rename(parts[0].getPath(), hadoop.Path(target, name)):
            raise OSError(f"cannot publish {name} below {path}")
        lines.append(json.dumps({"file": name, "bytes": parts[0].getLen()}))
    unfinished = hadoop.Path(hidden, MANIFEST)
    out = files.create(unfinished)
    out.write("".join(line + "\n" for line in lines).encode())
    out.close()
    if not files.rename(unfinished, hadoop.Path(target, MANIFEST)):
        raise OSError(f"{path} already has a manifest")
    files.delete(hadoop.Path(hidden), True)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_sha1, record_type, refers_to, payload)`` per record.

    Reads the files of the manifest and checks every digest; ``payload`` is null for revisits.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_sha1 string, record_type string, "
              "refers_to long, payload binary")
    names = [json.loads(row[0])["file"] for row in spark.read.text(f"{path}/{MANIFEST}").collect()]
    if not names:
        return spark.createDataFrame([], schema)

    def run(batches):
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for headers, block in read_records(archive.as_py()):
                    rows.append(_row(headers, block))
                    size += len(block)
                    if size > 8_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    return (spark.read.format("binaryFile").load([f"{path}/{name}" for name in names]).select("content")
            .mapInArrow(run, schema))


FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_sha1", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary())])


def _row(headers: dict[str, str], block: bytes) -> tuple:
    digest = b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload, length = None, int(headers["Payload-Length"])
    if headers["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if hashlib.sha1(payload).hexdigest() != digest or len(payload) != length:
            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    page_id, refers_to = (int(headers[name]) if headers.get(name) else None for name in ("Page-ID", "Refers-To-Page-ID"))
    return page_id, headers["WARC-Target-URI"], length, digest, headers["WARC-Type"], refers_to, payload


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in FIELDS]
    return pa.RecordBatch.from_arrays([pa.array(list(values), field.type) for values, field in zip(columns, FIELDS)],
                                      schema=FIELDS)
