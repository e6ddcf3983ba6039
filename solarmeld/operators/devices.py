"""Device classification and the selection of devices a fetch run covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarmeld.operators.catalog import resolve_type_code

MAX_KEYS_PER_REQUEST = 50
UNKNOWN = "unknown"


def classify(devices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign each device the catalog class that decides its points.

    With t the lower-cased type name: the first class by priority with a
    keyword occurring in t; else the class named exactly t; else the class of
    the type code; else 'unknown'.  A NULL type name goes straight to the
    code.  Adds ``device_class`` and ``method``.

    Keywords are looked for in the distinct type names only, and the classes
    found are joined back to the devices.
    """
    t = F.lower("type_name")
    rules = catalog.select("device_class", "priority", F.explode("keywords").alias("_keyword"))
    by_keyword = (devices.select(t.alias("_type")).distinct()
                  .join(rules, F.col("_type").contains(F.lower("_keyword")))
                  .groupBy("_type").agg(F.min_by("device_class", F.struct("priority", "device_class")).alias("_by_keyword")))
    by_name = catalog.select(F.col("device_class").alias("_by_name")).distinct()
    by_code = resolve_type_code(catalog).select(
        F.col("device_type").alias("_code"), F.col("device_class").alias("_by_code"))
    joined = (devices.withColumn("_type", t).join(by_keyword, "_type", "left")
              .join(by_name, F.col("_type") == F.col("_by_name"), "left")
              .join(by_code, F.col("device_type") == F.col("_code"), "left"))
    cls = F.coalesce("_by_keyword", "_by_name", "_by_code", F.lit(UNKNOWN))
    method = (F.when(F.col("_by_keyword").isNotNull(), "keyword").when(F.col("_by_name").isNotNull(), "name")
              .when(F.col("_by_code").isNotNull(), "code").otherwise("none"))
    return joined.select(*devices.columns, cls.alias("device_class"), method.alias("method"))


def measurable(classified: DataFrame, points: DataFrame) -> DataFrame:
    """Mark devices that can be fetched: a known class with at least one point."""
    n = points.select("device_class", "n_points")
    joined = classified.join(n, "device_class", "left")
    ok = (F.col("device_class") != UNKNOWN) & (F.coalesce("n_points", F.lit(0)) > 0)
    reason = F.when(ok, None).when(F.col("device_class") == UNKNOWN, "unknown_class").otherwise("no_points")
    return joined.select(*classified.columns, ok.alias("measurable"), reason.alias("reason"))


def _pieces(text: Column, lower: bool) -> Column:
    """Comma-separated list to trimmed (optionally lower-cased) non-empty pieces."""
    parts = F.split(F.coalesce(text, F.lit("")), ",")
    stripped = F.transform(parts, lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+\z", ""))
    if lower:
        stripped = F.transform(stripped, lambda p: F.lower(p))
    return F.filter(stripped, lambda p: p != "")


# Runs without a station list take every device; the devices are dealt into
# this many parts, so that such a run is not one task's work.
DEVICE_PARTS = 32


def filter_by_station(devices: DataFrame, runs: DataFrame) -> DataFrame:
    """(run, device) pairs whose station is in the run's station list.

    A null or blank list selects every device.
    """
    lists = runs.select("run_id", _pieces(F.col("ps_ids"), False).alias("_ids"))
    listed = lists.select("run_id", F.explode(F.array_distinct("_ids")).alias("ps_id"))
    unlisted = lists.filter(F.size("_ids") == 0).select(
        "run_id", F.explode(F.sequence(F.lit(0), F.lit(DEVICE_PARTS - 1))).alias("_part"))
    offered = devices.select("device_ps_key", "ps_id")
    part = F.pmod(F.xxhash64("device_ps_key"), F.lit(DEVICE_PARTS)).cast("int")
    columns = ["run_id", "device_ps_key", "ps_id"]
    return (offered.join(listed, "ps_id").select(*columns)
            .unionByName(offered.withColumn("_part", part).join(unlisted, "_part").select(*columns)))


def filter_by_device_type(selected: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep selected devices whose class or lower-cased type name is listed.

    ``selected`` carries run_id, device_class and type_name; its columns are
    kept.  An empty list keeps every device of the run.
    """
    lists = runs.select("run_id", _pieces(F.col("device_types"), True).alias("_types"))
    joined = selected.join(lists, "run_id")
    keep = ((F.size("_types") == 0)
            | F.array_contains("_types", F.col("device_class"))
            | F.coalesce(F.array_contains("_types", F.lower("type_name")), F.lit(False)))
    return joined.filter(keep).select(*selected.columns)


def group_devices(kept: DataFrame) -> DataFrame:
    """Sorted distinct key lists per (run, station, class).

    Keys are de-duplicated by the aggregation's partial step before the
    exchange; the sorted list is bounded by the station's device count.
    """
    return kept.groupBy("run_id", "ps_id", "device_class").agg(
        F.array_sort(F.collect_set("device_ps_key")).alias("device_keys")).select(
        "run_id", "ps_id", "device_class", "device_keys",
        F.size("device_keys").alias("n_devices"))


def chunk_device_keys(groups: DataFrame, max_keys: int = MAX_KEYS_PER_REQUEST) -> DataFrame:
    """Split each sorted key list into chunks of at most ``max_keys``."""
    if max_keys < 1:
        raise ValueError("max_keys must be positive")
    n_chunks = F.ceil(F.col("n_devices") / max_keys).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), n_chunks - 1),
                         lambda i: F.slice("device_keys", i * max_keys + 1, max_keys))
    exploded = groups.filter(F.col("n_devices") > 0).select(
        "run_id", "ps_id", "device_class", F.posexplode(chunks).alias("key_chunk", "chunk_keys"))
    return exploded.select("*", F.size("chunk_keys").alias("n_keys"))


def chunk_selected_keys(kept: DataFrame, max_keys: int = MAX_KEYS_PER_REQUEST) -> DataFrame:
    """Request chunks straight from (run, station, class, device) rows.

    Same result as ``chunk_device_keys(group_devices(kept))`` without ever
    building a group's full key list: keys are de-duplicated, ranked in code
    point order within their group (an external sort, so a very large
    station spills instead of failing), and only chunks of at most
    ``max_keys`` are collected.
    """
    if max_keys < 1:
        raise ValueError("max_keys must be positive")
    keys = kept.select("run_id", "ps_id", "device_class", "device_ps_key").distinct()
    order = Window.partitionBy("run_id", "ps_id", "device_class").orderBy("device_ps_key")
    ranked = keys.select("*", F.floor((F.row_number().over(order) - 1) / max_keys).cast("int").alias("key_chunk"))
    chunks = ranked.groupBy("run_id", "ps_id", "device_class", "key_chunk").agg(
        F.array_sort(F.collect_list("device_ps_key")).alias("chunk_keys"))
    return chunks.select("*", F.size("chunk_keys").alias("n_keys"))
