"""Item table jobs: typed import, JSON export, keyed copy and its dry run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators import items as I
from stratalog.session import new_output_dir
from stratalog.sources.tables import read_table


def import_items(spark: SparkSession, tables_dir: str, key_cols=I.ITEM_KEY, order_col: str = I.ORDER,
                 out_dir: str | None = None) -> DataFrame:
    """Type every cell of ``item_source``, keep the newest row per item key, write the table."""
    out = (out_dir or new_output_dir(spark, "items")).rstrip("/")
    I.import_items(read_table(spark, tables_dir, "item_source"), key_cols, order_col).write.parquet(f"{out}/items")
    return spark.read.parquet(f"{out}/items")


def export_items_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the typed items as JSON lines, one document per item, and read them back."""
    out = (out_dir or new_output_dir(spark, "items-json")).rstrip("/")
    items = I.import_items(read_table(spark, tables_dir, "item_source"))
    items.select(*I.ITEM_KEY, "item").write.json(f"{out}/items")
    back = spark.read.schema("tenant_id string, sku string, item string").json(f"{out}/items")
    return back.select("tenant_id", "sku", F.col("item").alias("item_json"))


def upsert_copy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy ``item_source`` into ``item_target`` and write the merged destination table."""
    out = (out_dir or new_output_dir(spark, "item-copy")).rstrip("/")
    merged = I.upsert_copy(read_table(spark, tables_dir, "item_source"), read_table(spark, tables_dir, "item_target"))
    merged.select("tenant_id", "sku", "line_no", "quantity", "unit_price", "label", "updated", "warehouse",
                  "origin").write.parquet(f"{out}/target")
    return spark.read.parquet(f"{out}/target")


def item_copy_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the copy: what would happen to each item key."""
    return I.item_copy_diff(read_table(spark, tables_dir, "item_source"), read_table(spark, tables_dir, "item_target"))
