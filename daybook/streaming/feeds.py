"""Structured Streaming jobs over landed feed files.

Each job reads a landing folder as a file stream, landed files taken in arrival order in
micro-batches, and keeps its result in a table under its work folder; the checkpoint records
which files were processed, so a restart neither loses nor repeats input. Jobs run with the
``availableNow`` trigger: they process what has landed and stop, which suits files that land
once a day.

Keyed results are committed as one version per micro-batch (``batch=<id>`` folders). A batch
replayed after a failure rewrites its own version from the version before it, so the result is
the same however often a batch runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.merges import upsert_latest
from daybook.operators.runs import latest_per_key
from daybook.plans.analytics import price_change_events
from daybook.sources import catalog
from daybook.sources.keyed import VersionedTable
from daybook.sources.landed import with_listing
from daybook.sources.schemas import ddl

TRANSFER_KEY = ("entry_id", "event", "element_in", "element_out", "time")


def feed_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int = 16,
                listed: bool = False) -> DataFrame:
    """A landed feed as a stream of files in arrival (modification time) order.

    A micro-batch takes up to ``files_per_batch`` files; every merge below is independent of
    where batch boundaries fall, so this only trades latency for fewer, larger batches.
    """
    stream = (spark.readStream.schema(ddl(table))
              .option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              # Arrival order matters, not file age: keep late files of any age eligible.
              .option("maxFileAge", "36500d")
              .parquet(landing))
    # With ``listed``, ``_pos`` orders repeated listings: the file's landing, then its row.
    return with_listing(stream) if listed else stream


def _run(stream: DataFrame, work: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Newest player state

STATE_COLUMNS = ("id", "snapshot_date", "snapshot_ts", "web_name", "team", "element_type", "now_cost",
                 "selected_by_percent", "status")


def player_latest_state(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Keep each player's row of the greatest ``snapshot_ts`` as feed files land.

    A late file never overwrites a newer snapshot, because the merge keeps the greatest
    snapshot, not the latest arrival.
    """
    table = VersionedTable(spark, f"{work}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*STATE_COLUMNS, "_pos")
        table.commit(upsert_latest(table.latest(before=batch_id), updates, ["id"], ["snapshot_ts", "_pos"]),
                     batch_id)

    _run(feed_stream(spark, landing, "player_feed", listed=True), work, handle)
    return table.latest().select(*STATE_COLUMNS)


# Distinct transfers

def _merge_transfers(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge rows of repeated logs into one row per transfer identity.

    first_landed_at and first_seen are minima; costs come from the earliest-landed row, ties
    going to the greatest snapshot_ts.
    """
    rank = F.struct(F.col("landed_at"), (-F.unix_micros("snapshot_ts")).alias("_neg_ts"))
    rows = batch.select(*TRANSFER_KEY, F.col("landed_at").alias("first_landed_at"),
                        F.col("snapshot_date").alias("first_seen"),
                        F.struct("element_in_cost", "element_out_cost").alias("_costs"),
                        rank.alias("_rank"))
    if prev is not None:
        rows = prev.select(*rows.columns).unionByName(rows)
    merged = rows.groupBy(*TRANSFER_KEY).agg(
        F.min("first_landed_at").alias("first_landed_at"), F.min("first_seen").alias("first_seen"),
        F.min_by(F.struct("_costs", "_rank"), "_rank").alias("_best"))
    return merged.select(*TRANSFER_KEY, "first_landed_at", "first_seen",
                         F.col("_best._costs").alias("_costs"), F.col("_best._rank").alias("_rank"))


def transfer_dedupe(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Each distinct manager transfer once, although every daily log resends the whole history."""
    table = VersionedTable(spark, f"{work}/transfers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.commit(_merge_transfers(table.latest(before=batch_id), batch), batch_id)

    _run(feed_stream(spark, landing, "manager_transfers"), work, handle)
    return table.latest().select(*TRANSFER_KEY, "first_landed_at", "first_seen",
                                 F.col("_costs.element_in_cost").alias("element_in_cost"),
                                 F.col("_costs.element_out_cost").alias("element_out_cost"))


def transfer_day_windows(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Distinct transfers and active managers per UTC day of the transfer time.

    The stream's deduplication state remembers every transfer identity, so each transfer is
    appended once to a day-partitioned log however often it is resent; a transfer landing days
    late lands in its own day. Unreadable times are dropped.
    """
    from daybook.plans.silver import iso_instant

    log = f"{work}/distinct"
    stream = (feed_stream(spark, landing, "manager_transfers")
              .dropDuplicates(list(TRANSFER_KEY))
              .select(*TRANSFER_KEY, iso_instant(F.col("time")).alias("transferred_at"))
              .where(F.col("transferred_at").isNotNull()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch: a replayed batch replaces only its own rows.
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    _run(stream, work, handle)
    if not catalog.path_exists(spark, log):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, transfers bigint, managers bigint")
    days = spark.read.parquet(log).groupBy(F.window("transferred_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct("entry_id").alias("managers"))
    return days.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "transfers", "managers")


# Price change alerts with late days

ALERT_COLUMNS = ("snapshot_date", "player_id", "web_name", "previous_date", "old_price_m",
                 "new_price_m", "change_m")


def price_change_alerts(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Alerts for every price change between consecutive snapshot days of a player.

    A micro-batch only stores its own listings, in a folder of its own: a replayed batch
    replaces itself, and a run that spans several batches is complete once all have been
    stored, whatever stops in between. Alerts are then derived from the stored prices, so a
    late day or a later run of a day withdraws the alerts that it contradicts.
    """
    prices = f"{work}/prices"

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("snapshot_date", "snapshot_ts", "id", "web_name", "now_cost", "_pos")
         .write.mode("overwrite").parquet(f"{prices}/batch={batch_id}"))

    _run(feed_stream(spark, landing, "player_feed", listed=True), work, handle)
    if not catalog.path_exists(spark, prices):
        return spark.createDataFrame([], "snapshot_date date, player_id bigint, web_name string, previous_date date, "
                                         "old_price_m double, new_price_m double, change_m double")
    stored = spark.read.parquet(prices).drop("batch")
    # One row per calendar day.
    runs = stored.groupBy("snapshot_date").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    players = latest_per_key(stored.join(F.broadcast(runs), ["snapshot_date", "snapshot_ts"], "left_semi"),
                             ["snapshot_date", "id"], ["_pos"], ["web_name", "now_cost"])
    return price_change_events(players).select(*ALERT_COLUMNS)
