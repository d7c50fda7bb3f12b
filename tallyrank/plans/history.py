"""How patients, leaders and records developed over time.

The patient views count the current version of each record: re-sent and repeated rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.dates import parse_day
from tallyrank.functions.labels import label_delimiter, label_regex
from tallyrank.operators.aggregate import count_by
from tallyrank.operators.clean import STATE, VACCINE
from tallyrank.operators.dedup import latest_values
from tallyrank.operators.layout import scratch_path, write_table
from tallyrank.operators.periods import attach_valid


def decade(age: Column) -> Column:
    """The age rounded down to a multiple of ten; null unless the text is one to three digits."""
    return F.when(age.rlike(r"\A[0-9]{1,3}\z"), F.floor(age.try_cast("int") / 10).cast("int") * 10)


def vaccinated_patients_by_group(doses: DataFrame) -> DataFrame:
    """Patients and doses by state, age decade and sex, with every subtotal.

    ``all_states``, ``all_ages`` and ``all_sexes`` tell a column that is taken together from a
    null value. Doses are counted per patient first. Of a patient's rows that fall together on a
    level, only the first counts as a patient there, so no patient key is shuffled again.
    """
    current = latest_values(doses, "record_id", "ingested_at", ["patient_key", "residence_uf", "patient_age", "patient_sex"])
    groups = [F.upper("residence_uf").alias(STATE), decade(F.col("patient_age")).alias("age_from"), F.col("patient_sex").alias("sex")]
    placed = current.select("patient_key", *groups).repartition("patient_key")
    patients = count_by(placed, ["patient_key", STATE, "age_from", "sex"], out="n")
    columns = (STATE, "age_from", "sex")
    first = {frozenset(columns): F.lit(True)}
    # Three sort orders serve all levels: each begins with the columns of its levels.
    for order, depths in ((columns, (0, 1, 2)), (("age_from", "sex", STATE), (1, 2)), (("sex", STATE, "age_from"), (1, 2))):
        for n in depths:
            first[frozenset(order[:n])] = F.row_number().over(Window.partitionBy("patient_key", *order[:n]).orderBy(*order[n:])) == 1
    # The grouping id has a bit for each column, the first one highest, set where it is taken together.
    split_by = [frozenset(c for i, c in enumerate(columns) if not level >> (2 - i) & 1) for level in range(8)]
    levels = patients.select("*", *[first[s].alias(f"_first{i}") for i, s in enumerate(split_by)]).cube(*columns).agg(
        F.grouping_id().cast("int").alias("_level"),
        *[F.grouping(c).alias(f"_{c}") for c in columns],
        *[F.count_if(f"_first{i}").alias(f"_patients{i}") for i in range(8)],
        F.sum("n").alias("doses"),
    )
    together = [(F.col(f"_{c}") == 1).alias(name) for c, name in ((STATE, "all_states"), ("age_from", "all_ages"), ("sex", "all_sexes"))]
    counted = F.get(F.array(*[f"_patients{i}" for i in range(8)]), F.col("_level"))
    return levels.select(*together, STATE, "age_from", "sex", counted.alias("patients"), "doses")


def vaccine_sequence_counts(doses: DataFrame) -> DataFrame:
    """The vaccines patients received, in order (``A > A > B``), and how many patients share each sequence.

    Vaccines follow the delimiter profile. Doses without a vaccine or a valid day are left out;
    doses of one day are ordered by record id.
    """
    current = latest_values(doses, "record_id", "ingested_at", ["patient_key", "vacina_nome", "applied_date"])
    usable = current.select(
        "patient_key", parse_day(F.col("applied_date")).alias("day"), "record_id", label_delimiter(F.col("vacina_nome")).alias(VACCINE)
    ).where((F.col(VACCINE) != "") & F.col("day").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("day", "record_id", VACCINE)))
    # Shuffled as plain rows: few doses of a patient meet before the shuffle, so lists made there would only be larger.
    sequences = usable.repartition("patient_key").groupBy("patient_key").agg(ordered.alias("_doses"))
    return count_by(
        sequences.select(F.array_join(F.col(f"_doses.{VACCINE}"), " > ").alias("sequence"), F.size("_doses").cast("bigint").alias("doses")),
        ["sequence", "doses"],
        out="patients",
    )


def _daily_counts(doses: DataFrame) -> DataFrame:
    """Doses ``n`` of each state, vaccine (regex profile) and valid day."""
    usable = doses.where(F.col("residence_uf").isNotNull() & F.col("vacina_nome").isNotNull())
    raw = count_by(usable, ["residence_uf", "vacina_nome", "applied_date"], out="n")
    keyed = raw.select(
        F.upper("residence_uf").alias(STATE), label_regex(F.col("vacina_nome")).alias(VACCINE), parse_day(F.col("applied_date")).alias("applied_on"), "n"
    ).where(F.col("applied_on").isNotNull())
    return keyed.groupBy(STATE, VACCINE, "applied_on").agg(F.sum("n").alias("n"))


def leader_changes_by_state(doses: DataFrame) -> DataFrame:
    """Each state's first leading vaccine and every later takeover, by doses applied to date.

    A tie goes to the smaller vaccine. Running totals only grow, so the leader of a day holds the
    largest total that any vaccine of the state has reached by then; no day-by-vaccine grid is needed.
    """
    return _leader_changes(_daily_counts(doses))


def _leader_changes(daily: DataFrame) -> DataFrame:
    total = F.sum("n").over(Window.partitionBy(STATE, VACCINE).orderBy("applied_on"))
    best = daily.withColumn("total", total).groupBy(STATE, "applied_on").agg(F.min(F.struct((-F.col("total")).alias("minus"), VACCINE)).alias("best"))
    days = Window.partitionBy(STATE).orderBy("applied_on")
    leaders = best.withColumn("leader", F.min("best").over(days)).withColumn("previous", F.lag(f"leader.{VACCINE}").over(days))
    return leaders.where(~F.col(f"leader.{VACCINE}").eqNullSafe(F.col("previous"))).select(
        STATE, "applied_on", F.col(f"leader.{VACCINE}").alias(VACCINE), (-F.col("leader.minus")).alias("total"), "previous"
    )


def doses_by_reign(doses: DataFrame) -> DataFrame:
    """How each state's doses split while one vaccine led it: did the leader earn its place then, or live on earlier doses?

    A reign lasts from the day a vaccine takes the lead, by doses applied to date, to the next takeover. One row
    per reign: ``doses`` applied in it, ``leader_doses`` of the leader among them, and the latter's percentage.
    """
    daily = write_table(_daily_counts(doses), scratch_path(doses.sparkSession, "daily-counts"))
    reigns = _leader_changes(daily).select(
        STATE,
        F.col("applied_on").alias("leads_from"),
        F.lead("applied_on").over(Window.partitionBy(STATE).orderBy("applied_on")).alias("leads_to"),
        F.struct(F.col(VACCINE).alias("leader"), F.col("applied_on").alias("since")).alias("reign"),
    )
    placed = attach_valid(daily, reigns, STATE, "applied_on", "leads_from", "leads_to")
    of_leader = F.sum(F.when(F.col(VACCINE) == F.col("reign.leader"), F.col("n")).otherwise(0))
    return (
        placed.groupBy(STATE, "reign")
        .agg(F.sum("n").alias("doses"), of_leader.alias("leader_doses"))
        .select(STATE, "reign.since", "reign.leader", "doses", "leader_doses", (100 * F.col("leader_doses") / F.col("doses")).alias("leader_percent"))
    )


def record_corrections(doses: DataFrame, key: str = "record_id", version: str = "ingested_at") -> DataFrame:
    """What each later version of a record changed: one row per column, with the old and new value.

    Rows of one version that differ resolve as they do for the record's current version: to the
    smallest by the other columns in table order, nulls first. Null equals null only.
    """
    columns = [c for c in doses.columns if c not in (key, version)]
    versions = doses.repartition(key).groupBy(key, version).agg(F.min(F.struct(*columns)).alias("new"))
    pairs = versions.withColumn("old", F.lag("new").over(Window.partitionBy(key).orderBy(version))).where(F.col("old").isNotNull())
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"), F.col(f"new.{c}").cast("string").alias("new_value"))
        for c in columns
    ])
    changed = F.filter(changes, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return pairs.select(key, F.col(version).alias("changed_at"), F.explode(changed).alias("_c")).select(key, "changed_at", "_c.*")
