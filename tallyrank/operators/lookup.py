"""Small fixed lookups: the state-to-region map and region colours.

Two shapes are offered. :func:`region_of` and :func:`lookup_with_default` turn
the map into a literal ``MAP`` expression, so the lookup is a hash probe inside
the same code-generated stage with no join at all. :func:`attach_region` is the
general left join for a caller's own dimension table; it broadcasts that table
only after checking its row count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.clean import col

# Region of each of the 27 Brazilian federative units, keyed by state code.
STATE_REGIONS: dict[str, str] = {
    "AC": "Norte", "AM": "Norte", "AP": "Norte", "PA": "Norte",
    "RO": "Norte", "RR": "Norte", "TO": "Norte",
    "AL": "Nordeste", "BA": "Nordeste", "CE": "Nordeste", "MA": "Nordeste",
    "PB": "Nordeste", "PE": "Nordeste", "PI": "Nordeste", "RN": "Nordeste",
    "SE": "Nordeste",
    "DF": "Centro-Oeste", "GO": "Centro-Oeste", "MS": "Centro-Oeste", "MT": "Centro-Oeste",
    "ES": "Sudeste", "MG": "Sudeste", "RJ": "Sudeste", "SP": "Sudeste",
    "PR": "Sul", "RS": "Sul", "SC": "Sul",
}

# Chart colour of each region, and the colour for a missing or unknown region.
REGION_COLORS: dict[str, str] = {
    "Sudeste": "#0891B2",
    "Nordeste": "#10B981",
    "Sul": "#8B5CF6",
    "Norte": "#F59E0B",
    "Centro-Oeste": "#EC4899",
}
DEFAULT_COLOR = "#94A3B8"

# Largest dimension table attach_region will broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def _map_literal(mapping: Mapping[str, str]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def lookup_with_default(key: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """The mapped value of ``key``; unknown and null keys get ``default``."""
    found = F.try_element_at(_map_literal(mapping), key)
    return found if default is None else F.coalesce(found, F.lit(default))


def region_of(state: Column) -> Column:
    """Region of an exact state code; null for codes outside the 27-state map."""
    return lookup_with_default(state, STATE_REGIONS)


def is_mapped_state(state: Column) -> Column:
    """True when the code is one of the 27 mapped state codes (exact match)."""
    return state.isin(*STATE_REGIONS)


def region_color(region: Column) -> Column:
    """Chart colour of a region, the default colour for null or unknown regions."""
    return lookup_with_default(region, REGION_COLORS, DEFAULT_COLOR)


def region_table(spark: SparkSession) -> DataFrame:
    """The state-to-region dimension as a 27-row table ``(state, region)``."""
    return spark.createDataFrame(sorted(STATE_REGIONS.items()), "state string, region string")


def attach_region(
    df: DataFrame,
    key: str = "state",
    dim: DataFrame | None = None,
    dim_key: str = "state",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-joins a dimension on ``key``; rows without a match keep a null attribute.

    The dimension must have unique keys, so no row is lost or repeated. The
    default dimension is the fixed 27-row region map. A caller's dimension is
    broadcast only when it has at most ``max_broadcast_rows`` rows; a larger one
    falls back to a shuffled join.
    """
    if dim is None:
        dim = region_table(df.sparkSession)
        small = True
    else:
        small = dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    dim = dim.withColumnRenamed(dim_key, "_dim_key")
    right = F.broadcast(dim) if small else dim
    return df.join(right, col(key) == F.col("_dim_key"), "left").drop("_dim_key")
