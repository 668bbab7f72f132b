"""Small helpers shared by the corpus operators: work tables and Arrow batch functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.session import fresh_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A corpus table below ``root``, in any file system Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, so a lost executor costs its
    running tasks and not the work before them.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


ROW_KEY = ("_row_file", "_row_number")


def with_row_keys(df: DataFrame, stored: bool = False) -> DataFrame:
    """The rows, each with a file and a number of its own in the columns ROW_KEY.

    Ids in the data may be null or repeated; these numbers are neither, and stay the same in every read.
    A table that is ``stored``, that is read from Parquet files as it is, is numbered by them; any
    other is written once.
    """
    rows = df if stored else keep(df, "keyed-rows")
    return rows.withColumns({"_row_file": F.xxhash64("_metadata.file_path"), "_row_number": F.col("_metadata.row_index")})


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def map_groups(df: DataFrame, compute: Callable[[list[tuple]], Iterable[tuple]], schema: str | StructType,
               rows: int = 1024) -> DataFrame:
    """Apply ``compute`` to lists of up to ``rows`` rows of each Arrow batch.

    ``rows`` also bounds how many rows a task holds as Python objects at a time.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                part = whole.slice(start, rows)
                found = list(compute(list(zip(*(column.to_pylist() for column in part.columns)))))
                columns = zip(*found) if found else [[] for _ in arrow]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(values), field.type) for values, field in zip(columns, arrow)],
                    schema=arrow)

    return df.mapInArrow(run, fields)


def map_rows(df: DataFrame, compute: Callable[[tuple], tuple | None], schema: str | StructType,
             rows: int = 1024) -> DataFrame:
    """Apply ``compute`` to every row in Arrow batches; a row for which it gives None is dropped."""
    return map_groups(df, lambda group: (out for row in group if (out := compute(row)) is not None), schema, rows)


def text_groups(batches: Iterator[pa.RecordBatch], characters: int) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(ids, texts) of rows of two such columns, about ``characters`` of text at a time."""
    for batch in batches:
        texts, start, size = batch.column(1).to_pylist(), 0, 0
        for at, text in enumerate(texts):
            size += len(text or "")
            if size >= characters or at == len(texts) - 1:
                yield batch.column(0)[start:at + 1], texts[start:at + 1]
                start, size = at + 1, 0


def with_field(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` and one more field."""
    return StructType([*df.schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields])
