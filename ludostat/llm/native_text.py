"""Column expressions on text shared by the operators built from Spark functions alone."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def strip_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def count_matches_length(text: Column, others: str) -> Column:
    """Characters left in ``text`` after removing every match of ``others``."""
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")
