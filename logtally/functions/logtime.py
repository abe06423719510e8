"""Strict parsing of log event times.

A valid log time is text that is exactly ``yyyy-MM-dd'T'HH:mm:ss`` and names a real
calendar second, read as UTC.  Anything else (a fraction, ``Z``, a space, an offset,
junk, 30 February) is unparseable and becomes NULL instead of failing the query.

Because valid text has fixed width and ASCII digits, its text order is its time order.
Filters compare the text directly, which Spark can push into a Parquet scan.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_PY_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(c: str | Column) -> Column:
    """UTC instant of a valid log time, else NULL.

    A ``Z`` is appended and parsed with an explicit offset, so the session time zone
    (and its daylight-saving gaps) never changes the instant.
    """
    c = _col(c)
    return F.when(
        c.rlike(_LOG_TIME_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(LOG_TIME_FORMAT + "X")),
    )


def is_valid_log_time(c: str | Column) -> Column:
    """True when the text is a valid log time; false for NULL and junk."""
    return F.coalesce(parse_log_time(c).isNotNull(), F.lit(False))


def valid_log_time_text(c: str | Column) -> Column:
    """The text itself when it is a valid log time, else NULL.

    ``max`` over this column is the latest valid time, already in the log format.
    """
    c = _col(c)
    return F.when(is_valid_log_time(c), c)


def log_day(c: str | Column) -> Column:
    """UTC calendar day of a valid log time, else NULL."""
    c = _col(c)
    return F.when(is_valid_log_time(c), F.substring(c, 1, 10).try_cast("date"))


def is_valid_watermark(value: str | None) -> bool:
    """Whether a saved watermark is a valid log time."""
    if value is None or not _PY_SHAPE.fullmatch(value):
        return False
    try:
        datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return False
    return True


def validate_watermark(value: str) -> str:
    """Return the watermark, or raise if it is not a valid log time.

    A bad bound must stop a run: compared as NULL it would silently select no rows and
    look like a day with no new data.
    """
    if not is_valid_watermark(value):
        raise ValueError(f"watermark {value!r} is not a valid yyyy-MM-dd'T'HH:mm:ss time")
    return value
