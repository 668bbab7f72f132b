"""The game's main payload, from landed JSON to the tables of its lists.

Fields that the library's schemas name become typed columns. All others stay together in one
VARIANT column, ``extra``, so a field that the game adds is stored from its first day on and can be
queried before anyone declares it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.nested import is_json_object
from daybook.sources.archive import ELEMENT_FIELDS, EVENT_FIELDS, POSITION_FIELDS, TEAM_FIELDS

EXTRA = "extra"
# Landed table -> the payload's list, and the fields that have a declared type.
LISTS = {
    "player_feed": ("elements", ELEMENT_FIELDS),
    "team_feed": ("teams", TEAM_FIELDS),
    "position_types": ("element_types", POSITION_FIELDS),
    "gameweek_feed": ("events", EVENT_FIELDS),
}


def newest_bodies(payloads: DataFrame) -> DataFrame:
    """Each day's newest request whose body is one whole JSON object.

    A body that was cut short never stands for its day, however late it came. Nor does one in which an
    object repeats a key, as a VARIANT cannot hold it.
    """
    usable = payloads.where(is_json_object(F.col("body")) & F.try_parse_json("body").isNotNull())
    newest = usable.groupBy("snapshot_date").agg(F.max(F.struct("snapshot_ts", "request_id")).alias("_newest"))
    return (usable.join(F.broadcast(newest), "snapshot_date")      # one row per day
            .where((F.col("snapshot_ts") == F.col("_newest.snapshot_ts")) & (F.col("request_id") == F.col("_newest.request_id")))
            .select("snapshot_date", "snapshot_ts", "fetched_at", "body"))


def _member(name: str) -> str:
    return f"$['{name}']"


def list_items(bodies: DataFrame, table: str) -> DataFrame:
    """One row per entry of a list, typed as the landed ``table``, with all other fields in ``extra``.

    A value that does not fit its declared type is null there. Null bodies, missing lists and
    entries that are no objects give no rows.
    """
    name, fields = LISTS[table]
    items = F.try_variant_get(F.parse_json("body"), _member(name), "array<variant>")
    rows = bodies.select("snapshot_date", "snapshot_ts", F.col("fetched_at").alias("landed_at"),
                         F.posexplode(items).alias("_at", "_item"))
    rows = rows.withColumn("_members", F.try_variant_get("_item", "$", "map<string,variant>")).where("_members IS NOT NULL")
    known = F.array(*(F.lit(field) for field, _ in fields))
    other = F.map_filter("_members", lambda key, _: ~F.array_contains(known, key))
    position = F.col("_at").cast("bigint").alias("_pos" if table == "player_feed" else "seq")
    return rows.select("snapshot_date", "snapshot_ts", "landed_at", position,
                       *(F.try_variant_get("_item", _member(field), kind).alias(field) for field, kind in fields),
                       F.when(F.size(other) > 0, F.to_variant_object(other)).alias(EXTRA))


def extra_field(column: str, name: str, kind: str) -> Column:
    """A field of the ``extra`` column as a typed value; null where a day lacks it."""
    return F.try_variant_get(column, _member(name), kind)
