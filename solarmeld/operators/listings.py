"""Paged station and device listings: page cut, object union, projection,
keyed refresh and version history.

The page walk is a window over narrow per-page flags (never the bodies), so
a very long listing costs one sort of small rows; objects are then joined
back to the accepted page ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarmeld.functions import jsonfields as J
from solarmeld.operators.readings import latest_per_key

STATION_LISTING = ["run_id"]
DEVICE_LISTING = ["run_id", "ps_id"]

FAILED_PAGE = "failed_page"
EMPTY_PAGE = "empty_page"
SHORT_PAGE = "short_page"
COUNT_REACHED = "count_reached"
NO_MORE_PAGES = "no_more_pages"

# Stored station fields: (stored name, JSON field, kind).
STATION_FIELDS = [
    ("ps_id", "ps_id", "text"), ("ps_name", "ps_name", "text"),
    ("install_date", "install_date", "text"), ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"), ("online_status", "online_status", "int"),
    ("description", "description", "text"), ("valid_flag", "valid_flag", "int"),
    ("grid_connection_status", "grid_connection_status", "int"),
    ("ps_fault_status", "ps_fault_status", "int"), ("ps_location", "ps_location", "text"),
    ("update_time_api", "update_time", "text"),
    ("ps_current_time_zone", "ps_current_time_zone", "text"),
    ("grid_connection_time", "grid_connection_time", "text"),
    ("connect_type", "connect_type", "int"), ("build_status", "build_status", "int"),
    ("ps_type", "ps_type", "int"),
]

# Stored device fields: (stored name, JSON field, kind).
DEVICE_FIELDS = [
    ("device_ps_key", "ps_key", "text"), ("ps_id", "ps_id", "text"),
    ("device_type", "device_type", "int"), ("type_name", "type_name", "text"),
    ("device_sn", "device_sn", "text"), ("dev_status", "dev_status", "text"),
    ("factory_name", "factory_name", "text"), ("uuid", "uuid", "text"),
    ("grid_connection_date", "grid_connection_date", "text"),
    ("device_name", "device_name", "text"), ("dev_fault_status", "dev_fault_status", "int"),
    ("rel_state", "rel_state", "int"), ("device_code", "device_code", "text"),
    ("device_model_id", "device_model_id", "text"),
    ("communication_dev_sn", "communication_dev_sn", "text"),
    ("device_model_code", "device_model_code", "text"), ("chnnl_id", "chnnl_id", "text"),
]

PAGE_VERSION = ["fetched_at", "response_id", "pos"]


def _nested_or_top(doc: Column, name: str) -> Column:
    nested = J.field(doc, "result_data")
    inner = F.try_variant_get(nested, f"$['{name}']", "variant")
    return F.coalesce(inner, J.field(doc, name))


def page_flags(pages: DataFrame) -> DataFrame:
    """Per page: failed, objects (array of variants), n_objects, row_count."""
    parsed = J.evaluate_once(pages, ["*"], _doc=J.parse_object(F.col("body")))
    d = F.col("_doc")
    failed = (F.col("error").isNotNull() | F.col("body").isNull() | d.isNull()
              | F.coalesce(J.result_code(d) != "1", F.lit(True)))
    objects = J.as_array(_nested_or_top(d, "pageList"))
    row_count = J.number_from_text(J.as_text(_nested_or_top(d, "rowCount"))).try_cast("long")
    return parsed.select(
        *[c for c in pages.columns if c not in ("body", "error")],
        failed.alias("failed"),
        F.when(~failed, objects).alias("objects"),
        F.coalesce(F.size(F.when(~failed, objects)), F.lit(0)).alias("n_objects"),
        F.when(~failed, row_count).alias("row_count"),
    ).drop("_doc")


def cut_pages(flags: DataFrame, listing: list[str]) -> DataFrame:
    """Walk each listing's pages in page order and mark the accepted ones.

    A listing stops before a failed or empty page, and after a page that is
    short or brings the running object count to exactly its rowCount.  Of a
    page asked for more than once (after an expired token) only the last
    answer counts; the others are left out.
    Adds ``accepted`` and ``stop`` (the reason a page ends the listing).
    """
    latest = Window.partitionBy(*listing, "page").orderBy(
        *[F.col(c).desc() for c in ("fetched_at", "attempt", "response_id") if c in flags.columns])
    narrow = flags.select(*listing, "response_id", "page", "page_size", "failed", "n_objects", "row_count",
                          F.row_number().over(latest).alias("_latest")).filter("_latest = 1")
    order = Window.partitionBy(*listing).orderBy("page", "response_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    running = F.sum("n_objects").over(order.rowsBetween(Window.unboundedPreceding, 0))
    stop_before = F.when(F.col("failed"), FAILED_PAGE).when(F.col("n_objects") == 0, EMPTY_PAGE)
    stop_after = (F.when(F.col("n_objects") < F.col("page_size"), SHORT_PAGE)
                  .when(running == F.col("row_count"), COUNT_REACHED))
    marked = narrow.select("*", stop_before.alias("_before"), stop_after.alias("_after"))
    ended = F.max((F.col("_before").isNotNull() | F.col("_after").isNotNull()).cast("int")).over(before)
    walked = marked.select("*", F.coalesce(ended, F.lit(0)).alias("_ended"))
    return walked.select(
        *listing, "response_id", "page", "n_objects", "row_count",
        ((F.col("_ended") == 0) & F.col("_before").isNull()).alias("accepted"),
        F.when(F.col("_ended") == 0, F.coalesce("_before", "_after")).alias("stop"),
    )


def listing_summary(walked: DataFrame, listing: list[str]) -> DataFrame:
    """One row per listing: pages and objects accepted, first rowCount, stop reason."""
    first_count = F.min_by("row_count", "page")
    stop = F.min_by("stop", F.when(F.col("stop").isNotNull(), F.col("page")))
    return walked.groupBy(*listing).agg(
        F.sum(F.col("accepted").cast("int")).cast("int").alias("pages_accepted"),
        F.sum(F.when(F.col("accepted"), F.col("n_objects")).otherwise(0)).cast("long")
        .alias("objects_accepted"),
        first_count.cast("long").alias("row_count"),
        F.coalesce(stop, F.lit(NO_MORE_PAGES)).alias("stop_reason"),
    )


def accepted_objects(flags: DataFrame, walked: DataFrame, entity: str) -> DataFrame:
    """One row per object of an accepted page, repeats kept.

    Columns: entity, run_id, response_id, page, pos, fetched_at, obj
    (variant), plus the page's ``ps_id`` for device listings.
    """
    ok_ids = walked.filter("accepted").select("response_id")
    carry = [c for c in ("run_id", "ps_id", "page", "fetched_at") if c in flags.columns]
    objs = flags.filter(F.col("objects").isNotNull()).select(
        "response_id", *carry, F.posexplode("objects").alias("pos", "obj"))
    kept = objs.join(ok_ids, "response_id", "left_semi")
    return kept.select(F.lit(entity).alias("entity"), "response_id", *carry, "pos", "obj")


def _project(obj: Column, spec) -> list[Column]:
    out = []
    for name, src, kind in spec:
        if kind == "text":
            out.append(J.text_field(obj, src).alias(name))
        elif kind == "double":
            out.append(J.number_field(obj, src).alias(name))
        else:
            out.append(J.int_field(obj, src).alias(name))
    return out


def project_stations(objects: DataFrame) -> DataFrame:
    """Accepted station objects mapped to the 17 stored fields."""
    return objects.select("response_id", "pos", "run_id", "fetched_at",
                          *_project(F.col("obj"), STATION_FIELDS))


def project_devices(objects: DataFrame) -> DataFrame:
    """Accepted device objects mapped to the 17 stored fields.

    ``ps_id`` is the object's own station, which differs from the listed
    station when a device has moved.
    """
    cols = [F.col("ps_id").alias("listed_ps_id")] if "ps_id" in objects.columns else []
    return objects.select("response_id", "pos", "run_id", "fetched_at", *cols,
                          *_project(F.col("obj"), DEVICE_FIELDS))


def refresh(projected: DataFrame, key: str, fields) -> DataFrame:
    """One stored row per non-null key: the newest object wins whole."""
    names = [f[0] for f in fields]
    keyed = projected.filter(F.col(key).isNotNull())
    return latest_per_key(keyed, [key], PAGE_VERSION).select(*names, "fetched_at")


def keyless(projected: DataFrame, key: str) -> DataFrame:
    """Objects rejected for a missing key, for quarantine."""
    return projected.filter(F.col(key).isNull()).select(
        "run_id", "response_id", "pos", F.lit(f"missing_{key}").alias("reason"))


def history(projected: DataFrame, key: str, fields, keep: list[str]) -> DataFrame:
    """Distinct versions of each entity with validity intervals.

    A version starts where any stored field differs from the previous row of
    the same key (NULL equal to NULL).  One window per key orders its rows.
    """
    names = [f[0] for f in fields]
    rows = projected.filter(F.col(key).isNotNull()).select(*names, *PAGE_VERSION)
    order = Window.partitionBy(key).orderBy(*PAGE_VERSION)
    changed = F.lit(False)
    for n in names:
        if n != key:
            changed = changed | ~F.col(n).eqNullSafe(F.lag(n).over(order))
    first = F.lag(key).over(order).isNull()
    starts = rows.select("*", (first | changed).alias("_start")).filter("_start")
    nxt = Window.partitionBy(key).orderBy("fetched_at", "response_id", "pos")
    valid_to = F.lead("fetched_at").over(nxt)
    return starts.select(
        key, F.col("fetched_at").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"), *keep)


def moves(projected: DataFrame) -> DataFrame:
    """Each time a device is listed under a different station than before."""
    rows = projected.filter(F.col("device_ps_key").isNotNull() & F.col("ps_id").isNotNull())
    order = Window.partitionBy("device_ps_key").orderBy(*PAGE_VERSION)
    prev = F.lag("ps_id").over(order)
    marked = rows.select("device_ps_key", "ps_id", "fetched_at", "run_id", prev.alias("_prev"))
    return marked.filter(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("ps_id"))).select(
        "device_ps_key", F.col("fetched_at").alias("moved_at"),
        F.col("_prev").alias("from_ps_id"), F.col("ps_id").alias("to_ps_id"), "run_id")
