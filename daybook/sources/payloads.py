"""Landed JSON payloads: one file per payload kind per day, read for any number of days.

Payloads land as ``<root>/<kind>/snapshot_date=<day>/...json[.gz]``. A kind that never landed
(a manager who is not tracked, say) yields nothing rather than an error, so optional feeds can
be absent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources import catalog


def read_payloads(spark: SparkSession, root: str, kind: str, schema: str | None = None,
                  multiline: bool = True, optional: bool = False) -> DataFrame | None:
    """Read every landed payload of ``kind``; the day comes from the folder name.

    ``multiline`` reads whole files as one JSON document each (the API's own payloads, where a
    top-level array gives one row per element); set it to False for JSON Lines, such as the raw
    archive. Give ``schema`` (DDL) to skip inference and pin types. With ``optional`` a kind
    with no files returns None.
    """
    path = f"{root.rstrip('/')}/{kind}"
    if not catalog.path_exists(spark, path):
        if optional:
            return None
        raise FileNotFoundError(path)
    reader = spark.read.option("multiLine", multiline).option("basePath", path)
    if schema:
        reader = reader.schema(f"{schema}, snapshot_date date")
    return reader.json(path)


def stamp_snapshot(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Give every row of a run the run's UTC instant and its UTC day."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    instant = F.lit(at.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").cast("timestamp")
    return df.withColumns({"snapshot_ts": instant, "snapshot_date": F.to_date(instant)})
