"""JSON helpers over Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json``; a malformed sub-value (a
device mapped to a string, a record that is a number) stays a readable
variant instead of nulling the whole document, as a typed ``from_json``
would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


# An object is known by its brace, after JSON's white space.
OBJECT_START = r"\A[ \t\n\r]*\{"
# Follows the body in the array that it is parsed in.
END_OF_BODY = "end of body"


def parse_object(text: Column) -> Column:
    """Parse text that must be one complete JSON object, else NULL.

    The parser ignores what follows a complete value, so the text is parsed
    as the first element of an array whose second is a mark: text after the
    object, or a brace too many, leaves the mark out of its place.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_OF_BODY}"]')))
    whole = F.filter(F.array(parsed), lambda v: as_text(v, "$[1]") == END_OF_BODY)
    bodies = F.transform(whole, lambda v: F.try_variant_get(v, "$[0]", "variant"))
    return F.when(text.rlike(OBJECT_START), F.get(bodies, F.lit(0)))


def as_text(v: Column, path: str = "$") -> Column:
    """Text of a JSON value: a string's content, a number's digits, NULL for
    JSON null, and the JSON text of anything else."""
    return F.try_variant_get(v, path, "string")


def as_object(v: Column, path: str = "$") -> Column:
    """A JSON object as ``map<string, variant>``; NULL when not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def as_texts(v: Column, path: str = "$") -> Column:
    """A JSON object as a map from name to ``as_text`` of its value; NULL when not an object.

    Each variant in a map repeats all field names of its document, so a map
    of many small values is far smaller, and faster to make, as text.
    """
    return F.try_variant_get(v, path, "map<string,string>")


def as_array(v: Column, path: str = "$") -> Column:
    """A JSON array as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def field(v: Column, name: str) -> Column:
    """The raw variant of one object field (SQL NULL when absent)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def number_from_text(text: Column) -> Column:
    """Read text as a DOUBLE when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def number_field(v: Column, name: str) -> Column:
    """A numeric field that may arrive as a JSON number or a numeric string."""
    return number_from_text(as_text(v, f"$['{name}']"))


def int_field(v: Column, name: str) -> Column:
    return number_field(v, name).try_cast("int")


def text_field(v: Column, name: str) -> Column:
    return as_text(v, f"$['{name}']")


def result_code(doc: Column) -> Column:
    """The envelope's result code as text; the JSON number 1 reads as "1"."""
    return as_text(doc, "$.result_code")


def evaluate_once(df, keep: list, **exprs):
    """Add columns whose expressions run exactly once per row.

    Catalyst pushes filters below projections by inlining the projected
    expressions, so a JSON parse or a variant-to-map conversion that several
    later filters read would be re-evaluated by each of them (and possibly
    before an exchange meant to parallelise it).  Columns produced by a
    generator are plain attributes that cannot be inlined, so the values are
    emitted through ``inline`` of a one-element array.
    """
    from pyspark.sql import functions as F
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))
