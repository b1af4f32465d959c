"""Header CSV files at the edges of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.session import path_exists

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a header CSV folder; quotes inside fields are doubled."""
    writer = df.write.mode("overwrite")
    for k, v in _CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder with a declared schema; a missing path gives an empty table.

    ``multiLine`` keeps line breaks inside quoted fields, at the cost of not splitting a file.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    for k, v in _CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)
