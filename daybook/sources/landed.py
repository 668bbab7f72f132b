"""Access to the landed feed tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.schemas import LANDED, ddl


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, ``<root>/<name>.parquet``, with its declared schema."""
    if name not in LANDED:
        raise KeyError(f"unknown landed table {name!r}")
    return spark.read.schema(ddl(name)).parquet(landed_path(root, name))


def with_listing(df: DataFrame) -> DataFrame:
    """Add ``_pos``, each row's listing position, for choosing among repeated listings: the
    landed file's modification time, then the row's index in that file (later is greater).

    Must be applied to a plain file scan; later steps carry the column along. Both parts are
    fixed-width numbers, so the column adds little to the shuffles it travels through.
    """
    return df.withColumn("_pos", F.struct(F.col("_metadata.file_modification_time").alias("landed"),
                                          F.col("_metadata.row_index").alias("row")))


class Landed:
    """The landed tables of one root, read lazily by attribute: ``Landed(spark, root).player_feed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def listed(self, name: str) -> DataFrame:
        """The table with each row's position in its landed file (see ``with_listing``)."""
        return with_listing(read_landed(self.spark, self.root, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return read_landed(self.spark, self.root, name)
        raise AttributeError(name)
