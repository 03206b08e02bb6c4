"""Reading raw feeds.

Each raw table is one Parquet (or CSV) dataset named after the table inside a
folder. Reads go through the declared schema so that column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .schemas import RAW_SCHEMAS

# What a missing file, a file in another format or damaged rows raise; some failed jobs arrive unconverted.
READ_ERRORS = (PySparkException, Py4JJavaError)


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{table}.{fmt}")


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table from ``folder/<table>.parquet`` and align it to the declared schema."""
    df = spark.read.parquet(table_path(folder, table))
    schema = RAW_SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw CSV export with a header using the declared schema; empty fields become NULL.

    Columns are matched by their header name, in any order. A missing column or
    a value that does not fit its type fails the read instead of becoming NULL.
    """
    path, declared = table_path(folder, table, "csv"), RAW_SCHEMAS[table]
    known = {f.name: f for f in declared.fields}
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    found = StructType([known.get(c, StructField(c, StringType())) for c in header])
    return (spark.read.schema(found).option("multiLine", True)
            .option("header", True).option("escape", '"').option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(path).select(*[f.name for f in declared.fields]))


class RawTables:
    """Lazy accessor for the nine raw feeds of one folder (each read once per session object)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.folder, table)
        return self._cache[table]
