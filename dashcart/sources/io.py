"""Sinks and catalog publishing: raw loads, views, stored marts, CSV exports and ad hoc SQL.

Stored tables live in one folder per layer (``<root>/<layer>/<table>``) and are
registered in the session catalog as ``<layer>.<table>``. Each write adds a
whole new version of the table, to which the name then switches: results read
from an earlier version stay readable, and a write that fails changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.quarantine import ACCEPTED, MISSING_VALUE, REJECTED, REPEATED_KEY, sort_out
from . import versions
from .raw import read_raw, read_raw_csv, table_path
from .schemas import RAW_SCHEMAS, RAW_TABLES


def default_root(spark: SparkSession) -> str:
    """Where stored layers go by default: a folder inside the session's warehouse directory."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), "dashcart")


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def _shown(df: DataFrame) -> DataFrame:
    """A stored model as its readers see it: without working columns, whose names begin with an underscore."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def _write_version(df: DataFrame, root: str, layer: str, name: str) -> str:
    path = versions.new_version(df.sparkSession, os.path.join(root, layer, name))
    # Models hold many hashed keys, which take half the room in this format.
    df.write.option("compression", "zstd").parquet(path)
    versions.complete(df.sparkSession, path)
    return path


def point_table(spark: SparkSession, table: str, path: str, schema: StructType) -> None:
    """Let the catalog table ``table`` read the Parquet files under ``path`` from now on."""
    known = spark.catalog.tableExists(table)
    if known and spark.table(table).schema == schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def publish_view(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Write a model's rows as a new version under ``root/layer/name`` and let the view ``layer.name`` show it.

    Unlike a temporary view it is there for every session on the catalog, and its
    readers scan stored rows instead of building the model again. Working columns
    (named with an underscore first) are stored but not shown.
    """
    spark = df.sparkSession
    ensure_layer(spark, layer)
    path = _write_version(df, root, layer, name)
    stored = _shown(spark.read.parquet(path))
    columns = ", ".join(f"`{c}`" for c in stored.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {columns} FROM parquet.`{path}`")
    return stored


def publish_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Write a model as a new version under ``root/layer/name``, let ``layer.name`` read it and return the stored rows."""
    spark = df.sparkSession
    ensure_layer(spark, layer)
    path = _write_version(df, root, layer, name)
    stored = spark.read.parquet(path)
    point_table(spark, f"{layer}.{name}", path, stored.schema)
    return stored


def stored_table(spark: SparkSession, root: str, layer: str, name: str, working_columns: bool = False) -> DataFrame | None:
    """The current version of a stored model, None if it was never stored."""
    path = versions.current(spark, os.path.join(root, layer, name))
    if path is None:
        return None
    return spark.read.parquet(path) if working_columns else _shown(spark.read.parquet(path))


def load_raw_tables(spark: SparkSession, source: str, root: str, tables: list[str] | None = None) -> DataFrame:
    """Load each raw feed with its declared schema into the raw layer, replacing the table whole.

    A missing file is reported as 'missing', a file that cannot be read or
    written as 'failed'; neither stops the other tables. Returns
    (table_name, status, rows) with the row count of the stored table.
    """
    results = []
    for t in tables or RAW_TABLES:
        parquet, csv = table_path(source, t), table_path(source, t, "csv")
        if not (versions.exists(spark, parquet) or versions.exists(spark, csv)):
            results.append((t, "missing", 0))
            continue
        try:
            if versions.exists(spark, parquet):
                df = read_raw(spark, source, t)
            else:
                df = read_raw_csv(spark, source, t)
            stored = publish_table(df, root, "raw", t)
            results.append((t, "loaded", stored.count()))
        except Exception:  # a broken table is reported and the load goes on
            results.append((t, "failed", 0))
    return spark.createDataFrame(results, "table_name string, status string, rows bigint")


def quarantine_feeds(spark: SparkSession, feeds: dict[str, DataFrame], required: dict[str, list[str]], root: str) -> DataFrame:
    """Split each feed into the tables ``accepted.<feed>`` and ``rejected.<feed>``, the latter with the reason.

    A feed is sorted out and written once, both parts together as one version
    under ``root/sorted/<feed>``, so they always add up to the rows read. The key
    of a feed is its first column; ``required`` names further columns that must
    be filled. Returns the number of rows read, accepted and rejected per feed.
    """
    counts = []
    for layer in (ACCEPTED, REJECTED):
        ensure_layer(spark, layer)
    for name, feed in feeds.items():
        path = versions.new_version(spark, os.path.join(root, "sorted", name))
        seen = Observation()
        (sort_out(feed, feed.columns[0], required.get(name, []))
         .observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(F.col("outcome") == ACCEPTED).alias("accepted"),
                  *[F.count_if(F.col("reason") == reason).alias(reason) for reason in (MISSING_VALUE, REPEATED_KEY)])
         .write.partitionBy("outcome").parquet(path))
        versions.complete(spark, path)
        point_table(spark, f"{ACCEPTED}.{name}", f"{path}/outcome={ACCEPTED}", feed.schema)
        point_table(spark, f"{REJECTED}.{name}", f"{path}/outcome={REJECTED}", StructType([*feed.schema, StructField("reason", StringType())]))
        counts.append((name, *[seen.get[c] for c in ("read", "accepted", MISSING_VALUE, REPEATED_KEY)]))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, accepted_rows bigint, missing_value_rows bigint, "
                                         "repeated_key_rows bigint")


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; NULL is an empty field, timestamps are ISO text without zone."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported CSV back with a schema; spaces inside fields are kept."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Export each table to ``target/<name>.csv`` and report (table_name, rows written)."""
    rows = []
    for name, df in tables.items():
        path = os.path.join(target, f"{name}.csv")
        written = Observation()
        export_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), path)
        rows.append((name, written.get["rows"]))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def adhoc_sql(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run a trusted caller's SELECT with named parameters (``:name``) over the published catalog."""
    text = sql.lstrip().lower()
    if not (text.startswith("select") or text.startswith("with")):
        raise ValueError("adhoc_sql runs SELECT queries only")
    return spark.sql(sql, args=args or None)



# Reference SQL (DuckDB over the raw tables) for the status tables of the loading and publishing jobs.
RAW_LOAD_STATUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'loaded' AS status, count(*) AS rows FROM {t}" for t in RAW_TABLES)

CSV_EXPORT_STATUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES)

# Columns besides the first that a row of a raw feed must fill.
REQUIRED_VALUES = {
    "delivery_partners": ["store_id"],
    "delivery_orders": ["customer_id", "store_id"],
    "order_items": ["order_id", "product_id"],
    "order_issues": ["order_id"],
    "marketing_spend": ["date", "channel"],
}


def _sorted_feed_sql(name: str) -> str:
    key = RAW_SCHEMAS[name].fieldNames()[0]
    whole = " AND ".join(f"{c} IS NOT NULL" for c in [key, *REQUIRED_VALUES.get(name, [])])
    return (f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(DISTINCT {key}) FILTER (WHERE {whole}) AS accepted_rows, "
            f"count(*) FILTER (WHERE NOT ({whole})) AS missing_value_rows, "
            f"count(*) FILTER (WHERE {whole}) - count(DISTINCT {key}) FILTER (WHERE {whole}) AS repeated_key_rows FROM {name}")


QUARANTINE_COUNTS_SQL = "\nUNION ALL\n".join(map(_sorted_feed_sql, RAW_TABLES))

STAGING_VIEWS = ["stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_dark_stores",
                 "stg_delivery_partners", "stg_order_issues", "stg_events", "stg_marketing_spend"]

STAGING_STATUS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'staging' AS layer, '{v}' AS table_name, count(*) AS rows FROM {v}" for v in STAGING_VIEWS)
