"""Labels that are probably misspellings of a more frequent label.

Two labels at most two edits apart share one of three pieces: cut one of them into three, and two
edits leave a piece untouched, at most two characters from its place. So labels meet by their pieces,
and only those that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.aggregate import count_by
from tallyrank.operators.clean import VACCINE, col

MOST_EDITS = 2


def _piece(label: Column, length: Column, part: Column, shift: Column | int = 0) -> Column:
    """``label``'s characters at the place of one of the pieces of a label of ``length``, moved by ``shift``."""
    start = lambda i: F.floor(length * i / (MOST_EDITS + 1)).cast("int")
    text = F.substring(label, start(part) + shift + 1, start(part + 1) - start(part))
    return F.struct(length.alias("length"), part.alias("part"), text.alias("text"))


def misspelt_labels(labels: DataFrame, label: str = VACCINE) -> DataFrame:
    """Every two different labels with an edit distance of 1 or 2, with the rows that hold each.

    ``likely`` is the more frequent one, a tie going to the smaller text. Case, accents and white space
    count as characters. Null labels are left out.
    """
    counts = count_by(labels.where(col(label).isNotNull()).select(col(label).alias("text")), ["text"], out="n")
    size, parts = F.length("text"), F.sequence(F.lit(0), F.lit(MOST_EDITS))
    shifts = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    own = F.transform(parts, lambda i: _piece(F.col("text"), size, i))
    lengths = F.sequence(F.greatest(size - MOST_EDITS, F.lit(0)), size)
    near = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(parts, lambda i: F.transform(shifts, lambda d: _piece(F.col("text"), n, i, d))))))
    short = counts.select(F.struct("text", "n").alias("a"), F.explode(own).alias("piece"))
    long = counts.select(F.struct("text", "n").alias("b"), F.explode(F.array_distinct(near)).alias("piece"))
    both = short.join(long, "piece").where(F.col("a.text") != F.col("b.text"))
    a_likely = (F.col("a.n") > F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.text") < F.col("b.text")))
    pairs = both.select(F.when(a_likely, F.col("b")).otherwise(F.col("a")).alias("label"), F.when(a_likely, F.col("a")).otherwise(F.col("b")).alias("likely")).distinct()
    distance = F.levenshtein("label.text", "likely.text", MOST_EDITS)
    found = pairs.select(
        F.col("label.text").alias("label"), F.col("likely.text").alias("likely"), distance.alias("distance"),
        F.col("label.n").alias("label_count"), F.col("likely.n").alias("likely_count"))
    return found.where(F.col("distance") > 0)
