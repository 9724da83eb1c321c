"""Relational building blocks: matchers, range joins, aggregations, checks."""

from curbline.operators.aggregates import (
    count_by,
    merge_vectors,
    segments_by_street,
    upsert_by_key,
    with_slope,
    year_counts,
    zero_fill,
)
from curbline.operators.matching import (
    all_ranges_intervals,
    build_street_index,
    ceiling_intervals,
    ceiling_keys,
    ceiling_lookup,
    ceiling_matched_groups,
    first_range_addresses,
    first_range_intervals,
    first_range_lookup,
    first_range_winners,
    known_street_tickets,
    match_all_ranges,
    match_ceiling,
    match_first_range,
    segment_universe,
)
from curbline.operators.filters import (
    filter_known_county,
    filter_matched,
    filter_valid_house,
    filter_years,
    in_side_range,
    street_matches,
)
from curbline.operators.range_join import range_join, range_left_join
from curbline.operators.ranges import overlapping_ranges, range_gaps, side_ranges
from curbline.operators.ranking import top_k_per_group
from curbline.operators.sql import sql_over_views

__all__ = [
    "all_ranges_intervals",
    "build_street_index",
    "ceiling_intervals",
    "ceiling_keys",
    "ceiling_lookup",
    "ceiling_matched_groups",
    "count_by",
    "filter_known_county",
    "filter_matched",
    "filter_valid_house",
    "filter_years",
    "first_range_addresses",
    "first_range_intervals",
    "first_range_lookup",
    "first_range_winners",
    "in_side_range",
    "known_street_tickets",
    "match_all_ranges",
    "match_ceiling",
    "match_first_range",
    "merge_vectors",
    "overlapping_ranges",
    "range_gaps",
    "range_join",
    "range_left_join",
    "segment_universe",
    "segments_by_street",
    "side_ranges",
    "sql_over_views",
    "street_matches",
    "top_k_per_group",
    "upsert_by_key",
    "with_slope",
    "year_counts",
    "zero_fill",
]
