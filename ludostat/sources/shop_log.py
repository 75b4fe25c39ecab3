"""Parse the web shop's text log into typed events.

A line reads ``[yyyy-MM-dd HH:mm:ss] LEVEL ACTOR ACTION [subject] key:value ...``.
Tokens are separated by runs of spaces or tabs.  Parsing is one projection
of built-in expressions (split, regex, higher-order array functions), so it
runs inside whole-stage code generation with no Python.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

EVENT_COLUMNS = ["line_no", "ts", "level", "actor", "action", "subject", "attrs"]


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null when not a valid time.

    One pattern check, then fixed-position substrings; invalid dates such as
    February 30 give null.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    return F.when(text.rlike(_TS) & (part(18, 2) < 60), F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)))


def _token(i: int) -> Column:
    return F.get(F.col("_tok"), i)


# A key:value token after the fifth: key up to the first colon, value after it.
_KEY = r"(?:^| )([^ :]*):[^ ]*"
_VALUE = r"(?:^| )[^ :]*:([^ ]*)"


def _attributes(tokens: Column) -> Column:
    """Map of the ``key:value`` tokens after the fifth; a repeated key keeps its first value.

    Keys and values come from two regex extractions over the tail; only when
    a key repeats does a lambda pick the first value of each key.
    """
    tail = F.array_join(F.slice(tokens, 6, F.greatest(F.size(tokens) - 5, F.lit(1))), " ")
    keys = F.regexp_extract_all(tail, F.lit(_KEY), 1)
    values = F.regexp_extract_all(tail, F.lit(_VALUE), 1)
    distinct = F.array_distinct(keys)
    first_values = F.transform(
        distinct, lambda k: F.element_at(values, F.array_position(keys, k).cast("int")))
    return F.when(F.size(distinct) == F.size(keys), F.map_from_arrays(keys, values)).otherwise(
        F.map_from_arrays(distinct, first_values))


def parse_shop_log(lines: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """``(line_no, line)`` rows to events; lines with fewer than five tokens give none.

    Tokens are the maximal runs of characters other than space and tab.
    ``ts`` is null when the time is not valid; ``level``, ``actor`` and
    ``action`` are tokens 3-5 as written; ``subject`` is token 6 when it holds
    no colon; ``attrs`` maps each later token holding a colon, split at its
    first colon.  Repeated lines stay separate events.  Only ``columns`` are worked out.

    The fields are produced by one generator over a one-element array, so
    filters that callers put on them (on ``ts`` or ``actor``) run on the
    parsed values instead of being rewritten into repeated tokenising of
    the raw line.
    """
    tokens = lines.select(
        "line_no", F.regexp_extract_all(F.col("line"), F.lit(r"[^ \t]+"), 0).alias("_tok"))
    parsed = tokens.select(
        "line_no",
        parse_timestamp(F.regexp_replace(F.regexp_replace(
            F.concat_ws(" ", _token(0), _token(1)), r"^\[", ""), r"\]$", "")).alias("ts"),
        _token(2).alias("level"),
        _token(3).alias("actor"),
        _token(4).alias("action"),
        F.when(~_token(5).contains(":"), _token(5)).alias("subject"),
        _attributes(F.col("_tok")).alias("attrs"),
        F.size("_tok").alias("_n"))
    # The generator passes the computed columns through unchanged; it stops
    # later filters from being pushed into the parsing expressions.
    barrier = F.inline(F.array(F.struct(*[F.col(c) for c in [*columns, "_n"]])))
    return parsed.select(barrier).filter(F.col("_n") >= 5).select(*columns)
