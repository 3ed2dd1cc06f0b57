"""Small Column helpers shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_nonzero(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor 0; the last argument is the default.

    Price messages come in two dialects and a zero in the preferred field means
    "not reported", so it falls through to the other dialect's field.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    *choices, default = parts
    return F.coalesce(*[F.nullif(c, F.lit(0.0)) for c in choices[:-1]], choices[-1], default)


def clamp(col: Column, low: float, high: float) -> Column:
    """Clamp into [low, high]; NULL stays NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(low)), F.lit(high)))


# Relative gap below which two computed levels count as equal: sums of the same
# prices taken over different frames differ by rounding noise of about 1e-15.
TIE = 1e-12


def above(a: Column, b: Column) -> Column:
    """a > b beyond rounding noise; NULL if either side is NULL."""
    return (a - b) > F.lit(TIE) * F.greatest(F.abs(a), F.abs(b))


def below(a: Column, b: Column) -> Column:
    """a < b beyond rounding noise; NULL if either side is NULL."""
    return above(b, a)


def trimmed(col: Column) -> Column:
    """The text without spaces, tabs and line breaks around it."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def canonical_symbol(col: Column) -> Column:
    """Upper-case ticker without white space around it; '' becomes NULL."""
    s = F.upper(trimmed(col))
    return F.when(s != "", s)


def iso_utc(col: Column) -> Column:
    """Timestamp as ISO 8601 UTC text with microseconds, e.g. 2025-02-03T00:02:05.861000Z."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def row_id(*cols: Column | str) -> Column:
    """Deterministic SHA-256 hex id of the given values joined by '|'."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)


def alert_id(symbol: str = "symbol", ts: str = "ts", seq: str = "seq", kind: Column | str = "alert_type") -> Column:
    """Alert key: SHA-256 of symbol, ISO event time, seq and alert type, joined by '|'.

    The same tick and rule always give the same id, so replays and reruns append
    nothing new to the alert log.
    """
    k = F.col(kind) if isinstance(kind, str) else kind
    return F.sha2(F.concat_ws("|", F.col(symbol), iso_utc(F.col(ts)), F.col(seq).cast("string"), k), 256)


def recursive_ema(values: Column, alpha: float) -> Column:
    """e = first value, then e = a*x + (1-a)*e over the rest of an oldest-first array."""
    return F.aggregate(
        F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(1))),
        F.element_at(values, 1),
        lambda e, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * e,
    )
