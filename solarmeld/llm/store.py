"""Intermediate tables in the shared folder that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Name of an unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read back from Parquet in the shared folder.

    Later steps read the files, so nothing before them runs twice and a lost
    executor costs no more than a repeated read.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """Each row as one struct ``row`` beside the named keys.

    Joins on the keys then never meet a column of the same name in the rows;
    ``select("row.*")`` gives the rows back.
    """
    return docs.select(F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()])


def shuffled(side: DataFrame) -> DataFrame:
    """The side of a join with whole texts, which is then planned alike at every size.

    Without this a small side is sent to all tasks and a larger one is not,
    and runs on small inputs would not show what large ones cost.
    """
    return side.hint("merge")


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], spread_by: str, how: str = "inner",
                parts: int = 16) -> DataFrame:
    """Join in which a key's rows on the left are dealt over several tasks.

    The right side, with few rows a key, is repeated for each part, so a key
    that fills much of the left side is not one task's work.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    right = right.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return left.withColumn("_part", part).join(right, [*keys, "_part"], how).drop("_part")


def hot_join(left: DataFrame, right: DataFrame, keys: list[str], rows: str, spread_by: str, parts: int = 16) -> DataFrame:
    """Inner join with a right side that knows how many ``rows`` of the left each of its keys has.

    Only keys with a thousandth of all rows or more are dealt over several
    tasks and repeated on the right.  There are a thousand of them at most, so
    every task can hold their list.
    """
    total = right.agg(F.sum(rows).alias("_total"))
    hot = right.join(F.broadcast(total), F.col(rows) * 1000 >= F.col("_total")).select(*keys, F.lit(parts).alias("_parts"))
    dealt = lambda side: side.join(F.broadcast(hot), keys, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    left = dealt(left).withColumn("_part", F.pmod(F.xxhash64(spread_by), F.col("_parts")).cast("int")).drop("_parts")
    right = dealt(right.drop(rows)).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return left.join(right, [*keys, "_part"]).drop("_part")
