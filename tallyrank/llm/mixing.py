"""Mixing document sources to target token weights by entropy balancing.

Every source gets a share of the token budget. Among all rates that meet these
shares, the mix takes the ones closest in relative entropy to the documents' own
preferences; they have the form ``min(cap, prior * exp(tilt of the source))``.
Newton steps on the convex dual find the tilts. Rates then become whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.layout import scratch_path, write_table

#: Documents of one source and size are dealt into so many cells by a hash, so that no cell holds a large share.
CELLS = 64


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters outside 0x20 and 0x09-0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), cap: float = 3.0) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share all
    tokens. A target stops at ``cap`` times its source's size; the excess is shared
    again by weight. The rows meet in one task: one per source, never per document.
    """

    def share(parts):
        pdf = pd.concat(list(parts), ignore_index=True)
        if pdf.empty:
            return
        null = pdf.source.isna()
        pdf = pdf.assign(key=[b"" if n else s.encode() for s, n in zip(pdf.source, null)], last=null)
        pdf = pdf.sort_values(["last", "key"], ignore_index=True)
        size = pdf.source_size.to_numpy(float)
        weight = np.resize(np.asarray(weights, float), len(pdf)) * (size > 0)
        target, open_ = np.zeros(len(pdf)), weight > 0
        left = size.sum()
        while open_.any():
            offer = np.where(open_, left * weight / weight[open_].sum(), 0)
            over = open_ & (offer > cap * size)
            if not over.any():
                target[open_] = offer[open_]
                break
            target[over] = cap * size[over]
            left -= target[over].sum()
            open_ &= ~over
        yield pdf.assign(target=target)[["source", "source_size", "target"]]

    return sizes.select("source", "source_size").coalesce(1).mapInPandas(share, "source string, source_size long, target double")


def balance(cells: DataFrame, cap: float = 3.0, steps: int = 30, tolerance: float = 1e-9) -> DataFrame:
    """Adds the ``tilt`` of each source that makes its expected tokens equal its target.

    ``cells`` has (source, target, prior, tokens): the tokens of a source's documents
    of one prior preference. Each step is one aggregation over the cells: tokens
    taken (gradient) and tokens still below the cap (curvature). The dual is separable,
    so Newton's step needs no matrix. A source whose target needs every document at the
    cap keeps the tilt that puts them there. ``cells`` must be cheap to read again.
    """
    tilts = cells.groupBy("source").agg(
        (F.log(F.first("target") / F.sum(F.col("prior") * F.col("tokens")))).alias("tilt"),
        F.min(F.log(F.lit(cap) / F.col("prior"))).alias("low"),
        F.max(F.log(F.lit(cap) / F.col("prior"))).alias("high"),
    )
    tilts = write_table(tilts, scratch_path(cells.sparkSession, "tilts"))
    for _ in range(steps):
        rate = F.col("prior") * F.exp("tilt")
        state = cells.join(tilts, cells.source.eqNullSafe(tilts.source)).select(
            cells.source, "target", "tilt", "low", "high", "tokens", F.least(rate, F.lit(cap)).alias("rate"), (rate < cap).alias("free")
        )
        sums = state.groupBy("source").agg(
            F.first("target").alias("target"), F.first("tilt").alias("tilt"), F.first("low").alias("low"), F.first("high").alias("high"),
            F.sum(F.col("rate") * F.col("tokens")).alias("taken"), F.sum(F.when(F.col("free"), F.col("rate") * F.col("tokens")).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("target") - F.col("taken")
        step = F.when(F.col("slope") > 0, gap / F.col("slope")).otherwise(F.signum(gap))
        moved = write_table(
            sums.select("source", F.least(F.col("high"), F.col("tilt") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step))).alias("tilt"), "low", "high",
                        (F.abs(gap) / F.greatest("target", F.lit(1.0))).alias("gap")),
            scratch_path(cells.sparkSession, "tilts"))
        worst = moved.agg(F.max("gap")).first()[0]
        if worst is None or worst <= tolerance:
            break
        tilts = moved
    return tilts.select("source", "tilt")


def _copies(pdf: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each cell of one source, largest documents first, carrying what rounding leaves on to the next cell."""
    pdf = pdf.sort_values(["size", "prior", "cell"], ascending=[False, True, True])
    carry, copies = 0.0, []
    for size, n, rate, most in zip(pdf["size"], pdf["n"], pdf["rate"], pdf["most"]):
        wanted = size * n * rate + carry
        take = int(min(max(round(wanted / size), 0), most * n))
        copies.append(take)
        carry = wanted - take * size
    return pdf.assign(copies=copies)[["source", "size", "prior", "cell", "n", "copies"]]


def mix(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), cap: int = 3, prior: str | None = None) -> DataFrame:
    """Number of copies of each document in the mix.

    ``docs`` has (doc_id, source, size); ``prior`` names an optional positive column of
    preferences. Returns doc_id, source, size, source_size, target and ``copies``, from 0
    to ``cap``. Documents without words get no copy. Repeated rows are separate documents.
    Which of several equal-sized documents get a copy more depends on a hash of doc_id
    alone, so reruns agree. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "source", "size", (F.col(prior).cast("double") if prior else F.lit(1.0)).alias("prior"), F.xxhash64("doc_id").alias("luck"))
    rows = write_table(rows.withColumn("cell", F.pmod("luck", F.lit(CELLS)).cast("int")), scratch_path(spark, "sizes"))
    cells = write_table(rows.groupBy("source", "size", "prior", "cell").agg(F.count("*").alias("n")), scratch_path(spark, "cells"))
    shares = write_table(targets(cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, cap), scratch_path(spark, "targets"))

    dual = cells.where("size > 0").groupBy("source", "prior").agg(F.sum(F.col("size") * F.col("n")).alias("tokens"))
    dual = dual.join(shares, dual.source.eqNullSafe(shares.source)).select(dual.source, "target", "prior", "tokens")
    tilts = balance(write_table(dual, scratch_path(spark, "dual")), cap)
    rated = cells.where("size > 0").join(tilts, cells.source.eqNullSafe(tilts.source)).select(
        cells["*"], F.least(F.lit(float(cap)), F.col("prior") * F.exp("tilt")).alias("rate"), F.lit(cap).alias("most"))
    plan = rated.groupBy("source").applyInPandas(_copies, "source string, size long, prior double, cell int, n long, copies long")

    same = ["source", "size", "prior", "cell"]
    plan = plan.withColumnsRenamed({k: f"plan_{k}" for k in same})
    alike = F.col("source").eqNullSafe(F.col("plan_source"))
    for k in same[1:]:
        alike &= F.col(k) == F.col(f"plan_{k}")
    dealt = rows.join(plan, alike, "left")
    place = F.row_number().over(Window.partitionBy(*same).orderBy("luck", "doc_id"))
    base = F.floor(F.col("copies") / F.col("n"))
    dealt = dealt.withColumn("copies", F.coalesce(base + F.when(place <= F.col("copies") - base * F.col("n"), 1).otherwise(0), F.lit(0)).cast("int"))
    return dealt.join(F.broadcast(shares.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")), "left").select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), cap: int = 3) -> DataFrame:
    """The mix itself: every document's row, with all its columns, as many times as the mix takes it.

    Rows that share a doc_id count together: each of them is repeated as the mix decides
    for the id, so ids should be unique.
    """
    counts = mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), weights, cap)
    counts = counts.groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.select(F.struct("*").alias("row")).join(counts, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
