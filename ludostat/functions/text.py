"""Text and date parsing expressions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Letters with marks and the base letter that they decompose to.

    Built by rule from Unicode canonical decomposition over the
    alphabets up to U+30FF, so that folding runs as one JVM-side ``translate``
    instead of a Python function per row.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x3100):
        ch = chr(cp)
        if not ch.isalpha():
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def fold_accents(text: Column) -> Column:
    """Lower-case, then replace each letter with a mark by its base letter.

    Marks may be part of the letter or follow it as characters of their own.
    """
    return F.regexp_replace(F.translate(F.lower(text), _ACCENTED, _PLAIN), r"\p{M}+", "")


def strict_date(text: Column) -> Column:
    """A date only when the text is exactly ``yyyy-MM-dd`` and valid, else null.

    The pattern check makes the plain text-to-date cast strict; the cast then
    rejects impossible days (February 30) by returning null.
    """
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other space stay."""
    return F.regexp_replace(text, r"^ +| +\z", "")


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space of any kind, no-break spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")
