"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def won(is_radiant: str | Column = "is_radiant", radiant_win: str | Column = "radiant_win") -> Column:
    """Whether the seat's side won: NULL when either side or winner is unknown."""
    return (_c(is_radiant) == _c(radiant_win))


def is_named(account: str | Column = "account_id") -> Column:
    """A named account: neither NULL nor the anonymous id 0."""
    a = _c(account)
    return a.isNotNull() & (a != 0)


def win_count(flag: str | Column = "won") -> Column:
    """Number of rows whose flag is true (NULL counts as not a win); 0 on no rows with a group."""
    return F.sum(F.when(_c(flag), 1).otherwise(0)).cast("bigint")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def nullif_zero(c: str | Column) -> Column:
    """Treat 0 as missing."""
    col = _c(c)
    return F.when(col != 0, col)


def game_clock(seconds: str | Column) -> Column:
    """Game time as ``[-]m:ss`` of the absolute seconds, e.g. ``-0:45`` or ``12:05``."""
    s = _c(seconds)
    a = F.abs(s)
    return F.when(s.isNull(), F.lit(None)).otherwise(
        F.concat(
            F.when(s < 0, F.lit("-")).otherwise(F.lit("")),
            (a.cast("bigint") / 60).cast("bigint").cast("string"),
            F.lit(":"),
            F.lpad((a % 60).cast("string"), 2, "0"),
        )
    )


def is_json_value(text: str | Column, opening: str) -> Column:
    """Whether a text is one whole JSON value that starts with ``opening``, a bracket or brace; never NULL.

    Spark's JSON functions stop at the end of a value and ignore what follows.
    Inside a longer array stray text shows: it changes the number of elements.
    """
    t = _c(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    return F.coalesce(F.ltrim(t, F.lit(" \t\r\n")).startswith(opening) & alone & followed, F.lit(False))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (literal text)."""
    col = _c(c)
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
