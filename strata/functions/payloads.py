"""Schemas and parsing of the JSON payloads in the deaths-by-cause documents.

A document carries two JSON objects as text: ``entityKey`` maps an entity id to
its ``{name, code}``, and ``variables`` maps a variable id to a series record
with parallel ``years``, ``entities`` and ``values`` arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)

VARIABLE_SCHEMA = T.StructType(
    [
        T.StructField("datasetName", T.StringType()),
        T.StructField("updatedAt", T.TimestampType()),
        T.StructField("years", T.ArrayType(T.StringType())),
        T.StructField("entities", T.ArrayType(T.LongType())),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)

ENTITY_MAP = T.MapType(T.StringType(), ENTITY_SCHEMA)
VARIABLE_MAP = T.MapType(T.StringType(), VARIABLE_SCHEMA)


_END = "end of text"


def parse_json_map(c: Column | str, map_type: T.MapType) -> Column:
    """JSON text to ``map<string, struct>``; undeclared fields are ignored.

    Text that is not exactly one valid JSON object gives NULL, also where an object
    is followed by anything else. The JSON reader stops at the end of the first
    value, so the text is read as the first of two entries of an array, and both
    must be found.
    """
    col = F.col(c) if isinstance(c, str) else c
    closed = F.concat(F.lit("["), col, F.lit(f', {{"{_END}": null}}]'))
    entries = F.from_json(closed, T.ArrayType(map_type), {"mode": "PERMISSIVE"})
    whole = (F.size(entries) == 2) & F.map_contains_key(F.get(entries, F.lit(1)), F.lit(_END))
    return F.when(whole, F.get(entries, F.lit(0)))
