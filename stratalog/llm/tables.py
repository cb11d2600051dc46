"""Work tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratalog.session import new_output_dir


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    What follows starts from the written table: a lost executor costs the reading
    of a few files, not the work before them.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
