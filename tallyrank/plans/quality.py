"""Data-quality reports on raw dose records: tokens, unmapped codes, quarantine,
stage row counts and record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyrank.functions.labels import label_regex
from tallyrank.functions.makers import fold_maker
from tallyrank.functions.tokens import NA_TOKENS, null_if_token
from tallyrank.operators.aggregate import count_by
from tallyrank.operators.clean import STATE, VACCINE, col
from tallyrank.operators.dedup import latest_per_key
from tallyrank.operators.lookup import is_mapped_state
from tallyrank.operators.ranking import top_n_with_ties
from tallyrank.plans.rankings import GROUP_COL, ITEM_COL, TOP_N, ranked_top

PARTITION_ROWS = 200_000


def na_token_counts(doses: DataFrame, tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """How often each missing-value token occurs in each string column.

    Each row is turned into the (column, token) pairs it actually holds, usually
    none, and those are counted with a map-side combine: one scan, and the
    shuffle carries at most one row per pair per task.
    """
    string_cols = [f.name for f in doses.schema.fields if isinstance(f.dataType, StringType)]
    hits = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("token")) for c in string_cols]),
        lambda e: e["token"].isin(*tokens),
    )
    found = doses.select(F.explode(hits).alias("_hit")).select("_hit.column_name", "_hit.token")
    return count_by(found, ["column_name", "token"], out="n")


def unmapped_state_codes(doses: DataFrame, group: str = GROUP_COL) -> DataFrame:
    """Upper-cased state codes outside the 27-state map with their row counts;
    null codes form one row of their own."""
    codes = doses.select(F.upper(col(group)).alias("state_code"))
    counted = count_by(codes, ["state_code"], out="n")
    return counted.where(F.col("state_code").isNull() | ~is_mapped_state(F.col("state_code"))).orderBy(
        F.col("n").desc(), "state_code"
    )


def quarantine_reason(group=None, item=None):
    """Why the flagship run cannot use or place a row, or null when it can.

    The first rule that holds wins: null state, null label, empty vaccine key,
    state outside the 27-state map.
    """
    g = col(GROUP_COL) if group is None else group
    i = col(ITEM_COL) if item is None else item
    return (
        F.when(g.isNull(), F.lit("null_state"))
        .when(i.isNull(), F.lit("null_label"))
        .when(label_regex(i) == F.lit(""), F.lit("empty_vaccine"))
        .when(~is_mapped_state(F.upper(g)), F.lit("unmapped_state"))
    )


def with_quarantine_reason(doses: DataFrame) -> DataFrame:
    """Every input row with its ``reason`` column (null for usable rows)."""
    return doses.withColumn("reason", quarantine_reason())


def stage_row_counts(doses: DataFrame, n: int = TOP_N, group: str = GROUP_COL, item: str = ITEM_COL) -> DataFrame:
    """Row counts at each stage of the flagship run: raw, cleaned, groups, result.

    One scan feeds all four numbers: rows are counted per (usable, state, vaccine)
    with unusable rows folded into one null group, and the four figures are read
    off that small table.
    """
    usable = col(group).isNotNull() & col(item).isNotNull()
    keyed = doses.select(
        usable.alias("usable"),
        F.when(usable, F.upper(col(group))).alias(STATE),
        F.when(usable, label_regex(col(item))).alias(VACCINE),
    )
    counts = count_by(keyed, ["usable", STATE, VACCINE])
    # Unusable rows form the only group with a null state, so ranking every group
    # and dropping that one afterwards gives the flagship's rows. Filtering after
    # the window keeps both branches on the same counts, whose shuffle Spark then
    # reuses: the source is read once.
    result = top_n_with_ties(counts, STATE, "count", n).where(F.col("usable"))
    totals = counts.agg(
        F.sum("count").cast("bigint").alias("raw"),
        F.coalesce(F.sum(F.when(F.col("usable"), F.col("count"))), F.lit(0)).cast("bigint").alias("cleaned"),
        F.count_if(F.col("usable")).cast("bigint").alias("groups"),
    )
    stages = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("n")),
                F.struct(F.lit("cleaned").alias("stage"), F.col("cleaned").alias("n")),
                F.struct(F.lit("groups").alias("stage"), F.col("groups").alias("n")),
            )
        ).alias("s")
    ).select("s.*")
    return stages.unionByName(result.agg(F.lit("result").alias("stage"), F.count(F.lit(1)).alias("n")))


def latest_record_per_id(doses: DataFrame) -> DataFrame:
    """The current version of each record: latest ``ingested_at`` per ``record_id``."""
    return latest_per_key(doses, "record_id", "ingested_at")


def duplicate_load_report(doses: DataFrame, system: str = "source_system", key: str = "record_id") -> DataFrame:
    """Per feeding system: rows, rows that exactly repeat another row, and record
    ids sent in more than one version.

    A row goes into the shuffle as its system, record id and a 128-bit hash of all
    its columns. Rows are partitioned once by (system, record id); counting
    identical rows and then versions per record both reuse that partitioning. There is
    at least a partition for every ``PARTITION_ROWS`` rows, so a task's memory doesn't grow with the table.
    """
    # Hashing skips nulls, so the null flags tell in which column a value stands.
    values = [col(c) for c in doses.columns] + [col(c).isNull() for c in doses.columns]
    digest = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
    tasks = doses.sparkSession.sparkContext.defaultParallelism
    distinct_rows = (
        doses.select(col(system), col(key), digest.alias("_row"))
        .repartition(max(tasks, doses.count() // PARTITION_ROWS + 1), col(system), col(key))
        .groupBy(col(system), col(key), "_row")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_record = distinct_rows.groupBy(col(system), col(key)).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_n")
    )
    return per_record.groupBy(col(system)).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        (F.sum("_n") - F.sum("_versions")).cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("_versions") > 1).cast("bigint").alias("n_resent_records"),
    )


def manufacturer_name_variants(doses: DataFrame, name: str = "manufacturer_name") -> DataFrame:
    """Every manufacturer spelling with the maker name it folds into and its rows.

    Names are counted first, so the folding runs once per distinct spelling.
    """
    counts = count_by(doses.where(col(name).isNotNull()).select(col(name)), [name], out="n")
    return counts.select(col(name), fold_maker(col(name)).alias("maker"), "n").orderBy("maker", F.col("n").desc(), name)


def top_makers_by_state(doses: DataFrame, n: int = TOP_N, group: str = GROUP_COL, name: str = "manufacturer_name") -> DataFrame:
    """The ``n`` makers (folded manufacturer names) with most doses per state, ties kept.

    Rows are counted per raw (state, name) pair first; folding and upper-casing run
    on that small table, and the counts are summed per (state, maker).
    """
    raw = count_by(doses.where(col(group).isNotNull() & col(name).isNotNull()), [group, name])
    keyed = raw.select(F.upper(col(group)).alias(STATE), fold_maker(col(name)).alias("maker"), "count")
    counts = keyed.groupBy(STATE, "maker").agg(F.sum("count").cast("bigint").alias("count"))
    return ranked_top(counts, n, STATE, "maker")
