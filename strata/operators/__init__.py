"""Frame operators: each takes a DataFrame (and parameters) and returns a DataFrame."""

from strata.operators.columns import (
    ColumnNameCollision,
    fill_numeric_nulls,
    fix_column_name,
    normalize_columns,
    project_rename,
    stamp_ingestion_date,
)
from strata.operators.filters import (
    drop_tag_rows,
    exclude_patterns,
    exclude_value,
    filter_in,
    filter_not_null,
    filter_range,
    keep_null_or_value,
    keep_value,
)
from strata.operators.merge import DuplicateSourceKeys, merge_rows, replace_keys_rows
from strata.operators.nested import explode_map, zip_explode
from strata.operators.relational import (
    distinct_rows,
    latest_per_key,
    lookup_join,
    panel_join,
    pivot_avg,
    pivot_first,
    preview,
    row_count,
    sort_rows,
    sql_over_views,
    top_k,
)

__all__ = [
    "ColumnNameCollision",
    "DuplicateSourceKeys",
    "distinct_rows",
    "drop_tag_rows",
    "exclude_patterns",
    "exclude_value",
    "explode_map",
    "fill_numeric_nulls",
    "filter_in",
    "filter_not_null",
    "filter_range",
    "fix_column_name",
    "keep_null_or_value",
    "keep_value",
    "latest_per_key",
    "lookup_join",
    "merge_rows",
    "normalize_columns",
    "panel_join",
    "pivot_avg",
    "pivot_first",
    "preview",
    "project_rename",
    "replace_keys_rows",
    "row_count",
    "sort_rows",
    "sql_over_views",
    "stamp_ingestion_date",
    "top_k",
    "zip_explode",
]
