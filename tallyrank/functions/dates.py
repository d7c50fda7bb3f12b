"""Day parsing for application dates typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_day(c: Column) -> Column:
    """A date from ``YYYY-MM-DD`` or ``DD/MM/YYYY`` text of exactly ten characters.

    Anything else, including impossible calendar dates, gives null. Old sentinel
    dates such as 1900-01-01 are valid dates and are kept.
    """
    return (
        F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(DMY_DAY), F.try_to_date(c, "dd/MM/yyyy"))
    )
