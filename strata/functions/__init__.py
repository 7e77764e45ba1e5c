"""Column expressions shared by the operators and the domain rules."""

from strata.functions.values import (
    contains_any,
    ends_with_any,
    is_number,
    lenient_float,
    lenient_int,
    lenient_long,
    starts_with_any,
    utc_date,
    year_span,
    year_tokens,
)
from strata.functions.payloads import (
    ENTITY_SCHEMA,
    ENTITY_MAP,
    VARIABLE_SCHEMA,
    VARIABLE_MAP,
    parse_json_map,
)

__all__ = [
    "ENTITY_MAP",
    "ENTITY_SCHEMA",
    "VARIABLE_MAP",
    "VARIABLE_SCHEMA",
    "contains_any",
    "ends_with_any",
    "is_number",
    "lenient_float",
    "lenient_int",
    "lenient_long",
    "parse_json_map",
    "starts_with_any",
    "utc_date",
    "year_span",
    "year_tokens",
]
