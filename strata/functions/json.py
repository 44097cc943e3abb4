"""JSON text helpers.

Landed API responses keep JSON as text. These helpers parse it with
``from_json``/``get_json_object`` so the work stays inside whole-stage codegen.
Leaves are parsed as strings and cast afterwards: a quoted ``"7"`` read
straight into a ``bigint`` field would null out the whole record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def to_long(c) -> Column:
    """Text or number to bigint; a quoted number counts, anything else is null."""
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("bigint"))


def to_int(c) -> Column:
    """Text or number to int; text that is not an integer (after trimming) is null."""
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("int"))


def whole_numbers(c) -> Column:
    """The entries of a text such as ``3, 0, 2``; null where one isn't a whole number. Blank text has none and gives null."""
    return F.when(F.trim(_col(c)) != "", F.transform(F.split(_col(c), ","), to_int))


def json_is_object(c) -> Column:
    """True when the text is one JSON object: not if it is cut off, nor if anything but white space follows it."""
    def elements(after: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), _col(c), F.lit(after)))

    # the second count finds a bracket in the text that ends the list early
    alone = (elements("]") == 1) & (elements(",0]") == 2)
    return F.coalesce(F.json_object_keys(_col(c)).isNotNull() & alone, F.lit(False))


def parse_json_array(c, element: T.DataType) -> Column:
    """Parse a JSON array text into ``array<element>``; null or junk give null."""
    return F.from_json(_col(c), T.ArrayType(element))


def json_array_count(c) -> Column:
    """Elements of a JSON array text: 0 for ``[]``, null for null, junk or a non-array."""
    return F.json_array_length(_col(c))


def json_field(c, path: str) -> Column:
    """A field of a JSON text by JSONPath (``$.a.b``); missing key or non-object gives null."""
    return F.get_json_object(_col(c), path)


def json_encode(c) -> Column:
    """Serialise a nested column to JSON text, keeping null fields; null stays null."""
    col = _col(c)
    return F.when(col.isNotNull(), F.to_json(col, {"ignoreNullFields": "false"}))
