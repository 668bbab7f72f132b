"""Keyed tables stored in versions, and kept current from a snapshot store day by day."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.sources.storage import DAY


class VersionedTable:
    """A table committed once per batch, in ``<path>/batch=<id>`` folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def latest(self, before: int | None = None) -> DataFrame | None:
        ids = [i for i in self.committed() if before is None or i < before]
        return self.read(ids[-1]) if ids else None

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/batch={batch_id}")

    def commit(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


class DailyTable:
    """A keyed table that takes in every day of a snapshot store once.

    ``merge`` gets the table so far (None at first) and the rows of the days it lacks. Beside
    each version stands a record of the days in it, with the time their files were written. The
    record is written last and a version without one is never read, so a stop in between only
    repeats that merge. A day that was rewritten after its merge cannot be taken out again; the
    table is then built anew from the store. So it is for a day older than the newest merged
    one if ``in_order`` says that ``merge`` needs its days in date order.
    """

    def __init__(self, spark: SparkSession, store: str, path: str, schema: StructType,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame], in_order: bool = False):
        self.spark, self.store, self.schema, self.merge, self.in_order = spark, store, schema, merge, in_order
        self.versions = VersionedTable(spark, f"{path}/versions")
        self.records = VersionedTable(spark, f"{path}/days")

    def stored_days(self) -> dict[date, object]:
        """Each day of the store and when its newest file was written (a calendar-sized list)."""
        rows = self.spark.read.schema(self.schema).parquet(self.store)
        days = rows.groupBy(DAY).agg(F.max("_metadata.file_modification_time").alias("written_at"))
        return dict(sorted(map(tuple, days.collect())))

    def catch_up(self, until: date | None = None) -> int:
        """Merge the store's days (up to ``until``) that the table lacks; returns how many it read."""
        stored = {day: at for day, at in self.stored_days().items() if until is None or day <= until}
        ids = self.records.committed()
        merged = dict(map(tuple, self.records.read(ids[-1]).collect())) if ids else {}
        new = [day for day in stored if day not in merged]
        rewritten = any(day in merged and merged[day] != at for day, at in stored.items())
        late = self.in_order and new and merged and new[0] < max(merged)
        if ids and not new and not rewritten:
            return 0
        table = self.versions.read(ids[-1]) if ids else None
        if rewritten or late:
            stored = {day: at for day, at in self.stored_days().items() if day in merged or day in stored}
            table, new, merged = None, list(stored), {}
        rows = self.spark.read.schema(self.schema).parquet(self.store).where(F.col(DAY).isin(new))
        version = ids[-1] + 1 if ids else 0
        self.versions.commit(self.merge(table, rows), version)
        record = [*merged.items(), *((day, stored[day]) for day in new)]
        self.records.commit(self.spark.createDataFrame(record, f"{DAY} date, written_at timestamp").coalesce(1), version)
        return len(new)

    def read(self) -> DataFrame:
        """The newest complete version."""
        return self.versions.read(self.records.committed()[-1])
