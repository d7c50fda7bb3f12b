"""Folding manufacturer names as typed into one name per maker.

Exports spell one maker several ways: case, accents, punctuation, abbreviations
and company-form suffixes differ. Folding upper-cases the name, replaces
accented capitals by plain ones, turns every other non-alphanumeric run into a
space, drops company-form words at the end and spells out abbreviations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capital letters, and the plain capitals they fold to, in the same order.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"

# Company-form words dropped from the end of a folded name.
COMPANY_FORMS = ("S A", "SA", "LTDA", "LTD", "INC", "ME", "EIRELI")

# Abbreviations spelled out in folded names.
ABBREVIATIONS = {"INST": "INSTITUTO", "LAB": "LABORATORIO"}


def fold_maker(c: Column) -> Column:
    """The folded maker name of a manufacturer name as typed."""
    s = F.translate(F.upper(c), ACCENTED, PLAIN)
    s = F.trim(F.regexp_replace(s, "[^A-Z0-9]+", " "))
    s = F.regexp_replace(s, "( (" + "|".join(COMPANY_FORMS) + "))+$", "")
    for short, full in ABBREVIATIONS.items():
        s = F.regexp_replace(s, rf"\b{short}\b", full)
    return s
