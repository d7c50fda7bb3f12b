"""Row cleaning: projections, key filters, missing-value tokens and profile keys.

The three profiles (see :mod:`tallyrank.functions.labels`) are expressed as a
keep condition plus two key expressions. Every condition starts with
``IS NOT NULL`` on both raw keys, which Catalyst pushes into the Parquet scan, so
rows no profile can use are never decoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.labels import (
    LABEL_PREFIX,
    WIDE_SPACE,
    label_delimiter,
    label_pattern,
    label_regex,
    normalize_code,
    strip_quotes,
    strip_whitespace,
)
from tallyrank.functions.tokens import NA_TOKENS, is_token, null_if_token

PROFILES: tuple[str, ...] = ("regex", "regex_trim", "delimiter")
STATE = "state"
VACCINE = "vaccine"
PROFILE = "profile"


def quote_name(name: str) -> str:
    """Back-quotes a column name, so names holding dots or spaces resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column by its literal name."""
    return F.col(quote_name(name))


def _all(conds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps only the named columns."""
    return df.select(*[col(c) for c in cols])


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows where any of the columns is null."""
    return df.where(_all(col(c).isNotNull() for c in cols))


def drop_empty_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows where a column is null or empty once its double quotes are stripped.

    White space alone is not empty.
    """
    return df.where(_all(strip_quotes(F.coalesce(col(c), F.lit(""))) != F.lit("") for c in cols))


def null_na_tokens(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Replaces values equal to a missing-value token with null in the given columns."""
    return df.withColumns({c: null_if_token(col(c), tokens) for c in cols})


def profile_parts(
    group: Column, item: Column, profile: str, prefix: str = LABEL_PREFIX
) -> tuple[Column, Column, Column]:
    """(keep condition, state key, vaccine key) of one cleaning profile.

    A row is usable exactly when the condition holds, and then both keys are
    non-null. The conditions only use cheap tests on the raw values, so when
    Catalyst pushes them below an aggregate or into the scan no regular
    expression runs per row.
    """
    both = group.isNotNull() & item.isNotNull()
    if profile == "regex":
        return both, normalize_code(group), label_regex(item, prefix)
    if profile == "regex_trim":
        # The label pattern fails to match exactly when the label is empty or
        # starts with a hyphen; those rows are dropped.
        cond = both & ~is_token(group) & ~is_token(item) & (item != F.lit("")) & ~item.startswith("-")
        vaccine = strip_whitespace(F.regexp_extract(item, label_pattern(prefix, WIDE_SPACE), 1), WIDE_SPACE)
        return cond, normalize_code(group), vaccine
    if profile == "delimiter":
        cond = both & (strip_quotes(group) != F.lit("")) & (strip_quotes(item) != F.lit(""))
        return cond, normalize_code(strip_quotes(group)), label_delimiter(item, prefix)
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def clean_pairs(
    df: DataFrame,
    group: str = "residence_uf",
    item: str = "vacina_nome",
    profile: str = "regex",
    keep: Sequence[str] = (),
    prefix: str = LABEL_PREFIX,
) -> DataFrame:
    """One ``(state, vaccine)`` row per usable input row under a profile.

    Repeated input rows stay repeated: each row is one dose. ``keep`` names input
    columns to carry along, such as a record id.
    """
    cond, state, vaccine = profile_parts(col(group), col(item), profile, prefix)
    return df.where(cond).select(*[col(k) for k in keep], state.alias(STATE), vaccine.alias(VACCINE))


def profile_pairs(
    df: DataFrame,
    group: str = "residence_uf",
    item: str = "vacina_nome",
    profiles: Sequence[str] = PROFILES,
    keep: Sequence[str] = (),
    prefix: str = LABEL_PREFIX,
) -> DataFrame:
    """``(profile, state, vaccine)`` rows for several profiles from a single scan.

    Each input row yields one row per profile that can use it. Feeding this to a
    grouped count lets Spark combine the rows map-side, so several profiles cost
    one read of the source instead of one read each.
    """
    g, i = col(group), col(item)
    entries = []
    for p in profiles:
        cond, state, vaccine = profile_parts(g, i, p, prefix)
        entries.append(
            F.when(
                cond,
                F.struct(F.lit(p).alias(PROFILE), state.alias(STATE), vaccine.alias(VACCINE)),
            )
        )
    usable = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (
        df.where(g.isNotNull() & i.isNotNull())
        .select(*[col(k) for k in keep], F.explode(usable).alias("_pair"))
        .select(*[col(k) for k in keep], "_pair.*")
    )
