"""Secrets in whole texts, and credentials that are spread over several parts.

Assignments, access keys and long hex strings are reported wherever they
stand.  Weaker parts (other key identifiers, random-looking strings, service
addresses) mean little alone: they are reported only when a part that
completes them stands within ``SCOPE`` characters.  Which do is an interval
join: scopes are cut into tiles, parts meet by text and any tile that they
touch, and the exact distance is checked on the pairs; each part is kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarmeld.llm import spans
from solarmeld.llm.store import written

KINDS = ["assign", "access", "hex"]
ASSIGN_VALUE = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"

PART_KINDS = ["identifier", "value", "endpoint"]
IDENTIFIER = (r"(?<![A-Za-z0-9])(?:ASIA|AIDA|AROA)[A-Z0-9]{12,}+"
              r"|(?i:client|account|access_?key|user)_?(?i:id|name)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{4,}+")
VALUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}+={0,2}"
ENDPOINT = r"[a-z]{2,10}://[^\x20\x09-\x0D\"'<>]++"
# One quick look decides whether a text can hold any of the above.
MAY_HOLD = r"[:=]|AKIA|ASIA|AIDA|AROA|[0-9a-f]{24}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32}"
SCOPE = 400


def certain_spans(text: Column) -> Column:
    """Assignments with a value of 6 characters or more, access keys of 20, hex of 24."""
    assigned = F.filter(spans.find_spans(text, "assign", ASSIGN_VALUE),
                        lambda s: F.length(F.regexp_extract(s["found"], ASSIGN_VALUE, 1)) >= 6)
    access = F.filter(spans.find_spans(text, "access", ACCESS), lambda s: F.length(s["found"]) >= 20)
    return spans.joined([assigned, access, spans.find_spans(text, "hex", HEX)])


def possible_parts(text: Column) -> Column:
    """Key identifiers, random-looking strings and addresses, good only together."""
    random_looking = F.filter(
        spans.find_spans(text, "value", VALUE),
        lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[a-z]") & s["found"].rlike("[A-Z]"))
    return spans.joined([spans.find_spans(text, "identifier", IDENTIFIER), random_looking,
                         spans.find_spans(text, "endpoint", ENDPOINT)])


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Of rows (row, part, weak), the weak ones that another part completes.

    A value is completed by an identifier or endpoint, and those by a value;
    the gap between the two is at most ``scope`` characters.
    """
    role = F.when(F.col("part.kind").isin("value", "assign"), "value").otherwise("place")
    parts = parts.select("row", "part", "weak", role.alias("role"))
    tile = lambda at: F.floor(at / scope).cast("int")
    other = parts.select(
        F.col("row").alias("_row"), F.col("role").alias("_role"), F.col("part.start").alias("_start"),
        F.col("part.end").alias("_end"),
        F.explode(F.sequence(tile(F.col("part.start") - scope), tile(F.col("part.end") + scope))).alias("_tile"))
    weak = parts.filter("weak").withColumn(
        "tile", F.explode(F.sequence(tile(F.col("part.start")), tile(F.col("part.end")))))
    near = ((F.col("part.start") - F.col("_end") <= scope) & (F.col("_start") - F.col("part.end") <= scope))
    ahead = weak.join(other, (F.col("row") == F.col("_row")) & (F.col("tile") == F.col("_tile"))
                      & (F.col("role") != F.col("_role")) & near, "left_semi")
    return ahead.select("row", "part").distinct()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = SCOPE) -> DataFrame:
    """One row per document: its id, ``certain`` spans and ``linked`` spans.

    A null text has none.  Rows that repeat an id are searched each on its own.
    """
    text = F.when(F.col(text_col).rlike(MAY_HOLD), F.col(text_col))
    found = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
             .select("id", certain_spans(F.col("text")).alias("certain"), possible_parts(F.col("text")).alias("parts"))
             .select(F.monotonically_increasing_id().alias("row"), "id", "certain",
                     spans.apart_from(F.col("parts"), F.col("certain")).alias("parts")))
    found = written(found, "secrets")
    each = found.filter(F.size("parts") > 0)
    parts = (each.select("row", F.explode("parts").alias("part"), F.lit(True).alias("weak"))
             .unionByName(each.select("row", F.explode("certain").alias("part"), F.lit(False).alias("weak"))
                          .filter("part.kind != 'hex'")))
    linked = linked_parts(parts, scope).groupBy("row").agg(F.collect_list("part").alias("linked"))
    return found.join(linked, "row", "left").select(
        "id", spans.by_start(F.col("certain"), KINDS).alias("certain"),
        F.coalesce("linked", spans.no_spans()).alias("linked"))
