"""Judging URLs by host rules, and by a tree of path templates where none fits.

URLs that a rule decides serve as labels for the rest.  Per host, paths become
templates: segments with digits, and segments in a place that takes many
values, turn into wildcards.  The templates form a tree.  From the host down,
a branch whose share of blocked URLs does not differ from its parent's beyond
chance is merged with it; one that differs gets a share of its own, smoothed
towards the parent's.  A template is rejected when that share is high.

All counts are taken over distinct path shapes, not over URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarmeld.llm.store import hot_join, spread_join, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOCATION = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
WILDCARD = "*"
# Segments that get a place of their own in the tree; the rest of a longer
# path counts as one more.
DEPTH = 3
MOST_BRANCHES = 20
# A branch stands alone when its share lies more standard errors than this
# from its parent's.
DIFFERENT = 2.0
SMOOTHING = 5.0
REJECT_SHARE = 0.8


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, LOCATION, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, LOCATION, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``, verdict) for the host or a parent domain; else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        found = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        fits = F.when(found, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def path_shape(path: Column) -> Column:
    """Segments of a path with those that hold digits as wildcards."""
    segments = F.split(F.regexp_replace(path, r"[^/]*[0-9][^/]*", WILDCARD), "/", DEPTH + 2)
    return F.slice(segments, 2, DEPTH + 1)


def generalised(shapes: DataFrame) -> DataFrame:
    """Shapes with a ``template``: places that take many values are wildcards."""
    shapes = shapes.withColumn("template", F.col("shape"))
    for place in range(DEPTH + 1):
        shapes = written(shapes.withColumn("parent", F.slice("template", 1, place))
                         .withColumn("segment", F.get("template", F.lit(place))), "path-shapes")
        variable = (shapes.filter(F.col("segment").isNotNull()).select("host", "parent", "segment").distinct()
                    .groupBy("host", "parent").agg(F.count("*").alias("branches"))
                    .filter(F.col("branches") > MOST_BRANCHES))
        wild = F.concat("parent", F.array(F.lit(WILDCARD)), F.slice("template", place + 2, DEPTH + 1))
        shapes = spread_join(shapes, variable, ["host", "parent"], "shape", "left").withColumn(
            "template", F.when(F.col("branches").isNotNull() & F.col("segment").isNotNull(), wild)
            .otherwise(F.col("template"))).drop("parent", "segment", "branches")
    return written(shapes, "path-templates")


def blocked_shares(shapes: DataFrame) -> DataFrame:
    """Per host and template: the smoothed share of blocked URLs (``share``)."""
    every = shapes.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("overall"))
    depth = F.explode(F.sequence(F.lit(0), F.size("template")))
    nodes = (shapes.select("host", "template", "labelled", "blocked", depth.alias("depth"))
             .groupBy("host", F.slice("template", F.lit(1), F.col("depth")).alias("node"))
             .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")))
    templates = shapes.select("host", "template").distinct()
    lines = spread_join(templates.withColumn("depth", depth).withColumn("node", F.slice("template", F.lit(1), F.col("depth"))),
                        nodes, ["host", "node"], "template").groupBy("host", "template").agg(
        F.array_sort(F.collect_list(F.struct("depth", "labelled", "blocked"))).alias("line"))

    def descend(parent: Column, node: Column) -> Column:
        labelled = node["labelled"].cast("double")
        error = F.sqrt(parent * (1 - parent) / labelled)
        own = (node["blocked"] + SMOOTHING * parent) / (labelled + SMOOTHING)
        alone = (labelled > 0) & (F.abs(node["blocked"] / labelled - parent) > DIFFERENT * error)
        return F.when(alone, own).otherwise(parent)

    return lines.crossJoin(F.broadcast(every)).select(
        "host", "template", F.aggregate("line", F.coalesce("overall", F.lit(0.5)), descend).alias("share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Verdict per row: id, host, path, rule (null if none fits), template, share, verdict.

    A null URL, or one without ``://``, has an empty host and path, and is
    judged like any other.  Rows that repeat an id are judged each on its own.
    """
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "id", "host", "path", "fit.*", path_shape(F.col("path")).alias("shape"))
    shapes = generalised(urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("blocked")))
    shares = written(spread_join(shapes, blocked_shares(shapes), ["host", "template"], "shape").select(
        "host", "shape", "urls", "template", "share"), "path-shares")
    judged = hot_join(urls, shares, ["host", "shape"], "urls", "id")
    learnt = F.when(F.col("share") >= REJECT_SHARE, "block").otherwise("allow")
    return judged.select("id", "host", "path", "rule", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
                         "share", F.coalesce("verdict", learnt).alias("verdict"))
