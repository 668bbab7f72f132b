"""An archive of landed payload bodies: each different body once, byte for byte, and who sent it.

``bodies`` holds every body under its SHA-256, compressed; ``requests`` has one row per request, in
a folder for its day, that names the body it answered. A body that is sent again, on any day and by
any source, takes no more space than its reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources import catalog
from daybook.sources.storage import DAY

REQUEST = ("source", "request_id", DAY, "sha256")


def request_bodies(source: str, payloads: DataFrame) -> DataFrame:
    """Landed payloads as ``(source, request_id, snapshot_date, body)`` with the body's UTF-8 bytes."""
    return payloads.select(F.lit(source).alias("source"), "request_id", DAY, F.col("body").cast("binary").alias("body"))


def archive_bodies(requests: DataFrame, path: str) -> None:
    """Add what the archive below ``path`` lacks; requests without a body are left out.

    Bodies are written before the requests that name them, so a stop in between leaves at worst a
    body without a request, and the next call completes it.
    """
    spark = requests.sparkSession
    hashed = requests.where("body IS NOT NULL").withColumn("sha256", F.sha2("body", 256))
    # Copies meet by their hash; the body itself travels once per task that holds it.
    bodies = hashed.groupBy("sha256").agg(F.first("body").alias("body"))
    sent = hashed.select(*REQUEST).distinct()
    if catalog.path_exists(spark, f"{path}/bodies/_SUCCESS"):
        bodies = bodies.join(spark.read.parquet(f"{path}/bodies").select("sha256"), "sha256", "left_anti")
    if catalog.path_exists(spark, f"{path}/requests/_SUCCESS"):
        sent = sent.join(_requests(spark, path), list(REQUEST), "left_anti")
    bodies.write.mode("append").option("compression", "zstd").parquet(f"{path}/bodies")
    sent.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(f"{path}/requests")


def _requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"source string, request_id bigint, sha256 string, {DAY} date").parquet(f"{path}/requests")


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """``(source, request_id, snapshot_date, sha256, body)`` of every archived request."""
    bodies = spark.read.schema("sha256 string, body binary").parquet(f"{path}/bodies")
    return _requests(spark, path).join(bodies, "sha256").select(*REQUEST, "body")


def archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Every archived request with its body's hash as read back, its length and how many share it."""
    requests = _requests(spark, path)
    bodies = spark.read.schema("sha256 string, body binary").parquet(f"{path}/bodies").select(
        "sha256", F.sha2("body", 256).alias("read_back"), F.octet_length("body").cast("bigint").alias("body_bytes"))
    shared = requests.groupBy("sha256").agg(F.count(F.lit(1)).alias("copies"))
    return requests.join(bodies.join(shared, "sha256"), "sha256").select(
        "source", "request_id", DAY, F.col("read_back").alias("sha256"), "body_bytes", "copies")


# Reference SQL (DuckDB).
RAW_PAYLOAD_ARCHIVE_SQL = """
WITH sent AS (
  SELECT 'bootstrap' AS source, request_id, snapshot_date, body FROM bootstrap_payloads WHERE body IS NOT NULL
  UNION SELECT 'entry', request_id, snapshot_date, body FROM entry_payloads WHERE body IS NOT NULL)
SELECT source, request_id, snapshot_date, sha256(body) AS sha256, strlen(body) AS body_bytes,
       count(*) OVER (PARTITION BY sha256(body)) AS copies
FROM sent
"""
