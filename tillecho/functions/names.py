"""First name extraction and dictionary-based gender inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEMALE = "Female"
MALE = "Male"
UNKNOWN_GENDER = "Unknown"


def keep_ascii_letters(text: Column) -> Column:
    """Remove all characters outside A-Z and a-z, including accented letters."""
    return F.regexp_replace(text, "[^A-Za-z]+", "")


def first_name(full_name: Column) -> Column:
    """Extract the ASCII letters before the first space. The input is not trimmed, and titles are treated as names."""
    return keep_ascii_letters(F.substring_index(full_name, " ", 1))


def normalize_name(name: Column) -> Column:
    """Reduce a name to its lowercase ASCII letters so that formatting variants match."""
    return F.lower(keep_ascii_letters(name))


def gender_label(name_class: Column) -> Column:
    """Map a name dictionary class to a gender label. This is inferred from the name, not a fact about the person."""
    return (
        F.when(name_class.isin("female", "mostly_female"), FEMALE)
        .when(name_class.isin("male", "mostly_male"), MALE)
        .otherwise(UNKNOWN_GENDER)
    )
