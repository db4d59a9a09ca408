"""Table-level building blocks: filters, joins, aggregates, ranking and set operations."""

from lakeworks.operators.aggregates import (
    arg_max,
    count_where,
    dedup_by_key,
    distinct_rows,
    exact_mean,
    first_last,
    frequencies,
    group_max,
    group_means,
    group_sum,
    pick_one,
    stage_counts,
    total_and_mean,
    word_count,
)
from lakeworks.operators.filters import (
    drop_nulls,
    drop_short_rows,
    fill_nulls,
    filter_any_of,
    filter_contains,
    filter_range,
    missing_fields,
    project,
    split_complete,
)
from lakeworks.operators.graphs import connected_components
from lakeworks.operators.joins import (
    attach_dimension,
    enrich_left,
    key_violations,
    lookup_by_name,
    lookup_with_fallback,
    merge_sources,
    orphan_keys,
)
from lakeworks.operators.ranking import head, number_rows, sample_rows, sort_rows, top_k, top_k_per_group
from lakeworks.operators.sets import consolidate

__all__ = [
    "arg_max",
    "attach_dimension",
    "connected_components",
    "consolidate",
    "count_where",
    "dedup_by_key",
    "distinct_rows",
    "drop_nulls",
    "drop_short_rows",
    "enrich_left",
    "exact_mean",
    "fill_nulls",
    "filter_any_of",
    "filter_contains",
    "filter_range",
    "first_last",
    "frequencies",
    "group_max",
    "group_means",
    "group_sum",
    "head",
    "key_violations",
    "lookup_by_name",
    "lookup_with_fallback",
    "merge_sources",
    "missing_fields",
    "number_rows",
    "orphan_keys",
    "pick_one",
    "project",
    "sample_rows",
    "sort_rows",
    "split_complete",
    "stage_counts",
    "top_k",
    "top_k_per_group",
    "total_and_mean",
    "word_count",
]
