"""Scalar column expressions: text normalization, UTC time, clamping.

Time helpers work on epoch microseconds, so a day or an hour is a UTC day or
hour whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Landing timestamps: ISO text with milliseconds and a Z, or a plain
# "date time" written in UTC.
ISO_MILLIS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
ISO_OPTIONAL_MILLIS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$"
PLAIN_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def evaluate_once(df, *columns: Column):
    """Select ``columns`` so that later filters cannot re-evaluate them.

    The optimizer pushes a filter below the projection that defines the
    columns it tests, substituting their definitions; for JSON parsing that
    means parsing every document twice. Columns produced by a generator are
    not substituted, so the values are computed once and filters stay above.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def fold_name(c: Column | str) -> Column:
    """Trimmed and lower-cased by Unicode case mapping; accents are kept."""
    return F.lower(trim_ws(c))


def digits_to_int(text: Column) -> Column:
    """Integer value of text made only of ASCII digits, else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def season_from_text(c: Column | str) -> Column:
    """Season text with spaces trimmed, as an integer when only digits remain.

    ``'019'`` gives 19 and ``' 2019'`` gives 2019; ``'2019/20'``, ``'next'`` and
    null give null, never a cast error.
    """
    return digits_to_int(F.trim(col_of(c)))


def parse_utc_text(c: Column | str, allow_plain: bool = True,
                   optional_millis: bool = False) -> Column:
    """Parse landing timestamp text as a UTC instant; other text gives null.

    Accepted: ``YYYY-MM-DDTHH:MM:SS.fffZ`` (the milliseconds optional when
    ``optional_millis``) and, when ``allow_plain``, ``YYYY-MM-DD HH:MM:SS``
    read as UTC. Impossible dates such as February 30th give null.
    """
    text = col_of(c)
    iso = ISO_OPTIONAL_MILLIS_Z if optional_millis else ISO_MILLIS_Z
    with_millis = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    without_millis = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    parsed = F.when(text.rlike(iso),
                    F.when(text.contains("."), with_millis).otherwise(without_millis))
    if allow_plain:
        plain = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
        parsed = parsed.when(text.rlike(PLAIN_DATETIME), plain)
    return parsed


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'") -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              col_of(ts).cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def clamp_rank(raw: Column | str, lo: float = 1.0, hi: float = 20.0) -> Column:
    """Bound a predicted rank to ``[lo, hi]`` without rounding.

    At most ``lo`` gives ``lo``, at least ``hi`` gives ``hi``, anything between
    is kept. Null and NaN give null (``least``/``greatest`` would turn a null
    into ``lo``).
    """
    x = col_of(raw)
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
            .when(x <= F.lit(lo), F.lit(float(lo)))
            .when(x >= F.lit(hi), F.lit(float(hi)))
            .otherwise(x.cast("double")))


def league_points(win: Column | str = "win", draw: Column | str = "draw") -> Column:
    """Three points per win and one per draw."""
    return F.lit(3) * col_of(win) + col_of(draw)


def default_league(c: Column | str = "league_id", league_id: int = 135) -> Column:
    """A missing league id means the default league."""
    return F.coalesce(col_of(c), F.lit(league_id).cast("bigint"))
