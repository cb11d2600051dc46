"""Key-value item tables: typed import, JSON export, keyed copy and its dry run.

An item table export has one string column per attribute, an item key of one or
more columns, and an order column (``line_no``) where a greater value is newer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_KEY = ("tenant_id", "sku")
ORDER = "line_no"
# Cell typing: one or more ASCII digits and nothing else is a number (N); anything
# else, including signs, points, spaces, a trailing newline and other digit
# scripts, is a string (S). ``\z`` rather than ``$``, which would accept "12\n".
NUMBER_PATTERN = r"^[0-9]+\z"


def newest_per_key(df: DataFrame, key_cols=ITEM_KEY, order_col: str = ORDER) -> DataFrame:
    """The row with the greatest ``order_col`` per item key (a partial aggregate)."""
    others = [c for c in df.columns if c not in key_cols]
    order_first = [order_col] + [c for c in others if c != order_col]
    best = df.groupBy(*key_cols).agg(F.max(F.struct(*order_first)).alias("_b"))
    return best.select(*key_cols, *[F.col(f"_b.{c}").alias(c) for c in order_first]).select(*df.columns)


def typed_cell(value: Column) -> Column:
    """``struct<N,S>`` with exactly one field set to the cell text; null is the empty string."""
    text = F.coalesce(value, F.lit(""))
    is_number = text.rlike(NUMBER_PATTERN)
    return F.struct(F.when(is_number, text).alias("N"), F.when(~is_number, text).alias("S"))


def import_items(df: DataFrame, key_cols=ITEM_KEY, order_col: str = ORDER) -> DataFrame:
    """Type every cell and keep the newest row per item key.

    Returns the key columns, the order column and ``item``: a map from every
    other column name (key columns included) to its typed cell.
    """
    newest = newest_per_key(df, key_cols, order_col)
    attrs = [c for c in df.columns if c != order_col]
    item = F.create_map(*[x for c in attrs for x in (F.lit(c), typed_cell(F.col(c)))])
    return newest.select(*key_cols, F.col(order_col).cast("bigint").alias(order_col), item.alias("item"))


def export_items_json(items: DataFrame, key_cols=ITEM_KEY) -> DataFrame:
    """One JSON document per item: attribute name to ``{"N": text}`` or ``{"S": text}``."""
    return items.select(*key_cols, F.to_json(F.col("item")).alias("item_json"))


def upsert_copy(source: DataFrame, target: DataFrame, key_cols=ITEM_KEY, order_col: str = ORDER) -> DataFrame:
    """Copy ``source`` into ``target``: source items replace target items whole.

    Target items whose key is not in the source remain. A replaced item takes
    every value from the source, so target-only attributes become null, and
    source-only attributes are null on kept target items. ``origin`` tells which
    table a row came from. Copying twice gives the same table.
    """
    src = newest_per_key(source, key_cols, order_col).withColumn("origin", F.lit("source"))
    dst = newest_per_key(target, key_cols, order_col)
    kept = dst.join(src.select(*key_cols), list(key_cols), "left_anti").withColumn("origin", F.lit("target"))
    return src.unionByName(kept, allowMissingColumns=True)


def item_copy_diff(source: DataFrame, target: DataFrame, key_cols=ITEM_KEY, order_col: str = ORDER,
                   compared=("quantity", "unit_price", "label")) -> DataFrame:
    """What :func:`upsert_copy` would do to each key: insert, keep, replace or unchanged."""
    src = newest_per_key(source, key_cols, order_col).select(
        *key_cols, F.lit(True).alias("_in_src"), *[F.col(c).alias(f"_s_{c}") for c in compared])
    dst = newest_per_key(target, key_cols, order_col).select(
        *key_cols, F.lit(True).alias("_in_dst"), *[F.col(c).alias(f"_d_{c}") for c in compared])
    both = src.join(dst, list(key_cols), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"_s_{c}").eqNullSafe(F.col(f"_d_{c}")) for c in compared])
    outcome = (F.when(F.col("_in_dst").isNull(), F.lit("insert"))
               .when(F.col("_in_src").isNull(), F.lit("keep"))
               .when(same, F.lit("unchanged"))
               .otherwise(F.lit("replace")))
    return both.select(*key_cols, outcome.alias("outcome"))
