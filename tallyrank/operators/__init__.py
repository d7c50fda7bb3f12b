"""DataFrame-to-DataFrame operators that compose with ``df.transform``."""

from tallyrank.operators.aggregate import (
    count_by,
    first_per_key,
    row_count,
    share_of_total,
    sum_by,
    winner_per_group,
)
from tallyrank.operators.clean import (
    PROFILES,
    clean_pairs,
    drop_empty_keys,
    drop_null_keys,
    null_na_tokens,
    profile_pairs,
    project,
)
from tallyrank.operators.dedup import latest_per_key
from tallyrank.operators.layout import collect_result, materialize, rebalance, write_table
from tallyrank.operators.lookup import (
    REGION_COLORS,
    STATE_REGIONS,
    attach_region,
    lookup_with_default,
    region_color,
    region_of,
    region_table,
)
from tallyrank.operators.periods import attach_valid
from tallyrank.operators.ranking import (
    leader_per_group,
    position_in_group,
    preview,
    rank_in_group,
    rows_at_group_max,
    sort_rows,
    top_k,
    top_n_exact,
    top_n_with_ties,
)
from tallyrank.operators.reshape import pivot_variants, unpivot_stages
from tallyrank.operators.sketch import approx_top_items

__all__ = [
    "PROFILES",
    "REGION_COLORS",
    "STATE_REGIONS",
    "approx_top_items",
    "attach_region",
    "attach_valid",
    "clean_pairs",
    "collect_result",
    "count_by",
    "drop_empty_keys",
    "drop_null_keys",
    "first_per_key",
    "latest_per_key",
    "leader_per_group",
    "lookup_with_default",
    "materialize",
    "null_na_tokens",
    "pivot_variants",
    "position_in_group",
    "preview",
    "profile_pairs",
    "project",
    "rank_in_group",
    "rebalance",
    "region_color",
    "region_of",
    "region_table",
    "row_count",
    "rows_at_group_max",
    "share_of_total",
    "sort_rows",
    "sum_by",
    "top_k",
    "top_n_exact",
    "top_n_with_ties",
    "unpivot_stages",
    "winner_per_group",
    "write_table",
]
