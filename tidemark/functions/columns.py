"""Small typed-conversion helpers shared by the jobs.

The inputs are dirty and the sessions run with ANSI mode on, so every
text-to-type conversion here is a ``try_`` form that yields null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of times inside change images and cells.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

def empty_text_map() -> Column:
    return F.expr("cast(map() as map<string,string>)")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_utc(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as a UTC instant, whatever the session zone."""
    return F.try_to_timestamp(F.concat(col_(c), F.lit(" +0000")), F.lit(TEXT_TIME_FORMAT + " Z"))


def utc_to_text(c) -> Column:
    """A timestamp rendered as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return F.date_format(F.to_utc_timestamp(col_(c), F.current_timezone()), TEXT_TIME_FORMAT)


def utf8(c) -> Column:
    """Binary column decoded as UTF-8 text (null stays null)."""
    return F.decode(col_(c), "UTF-8")


def window_start(ts, size_seconds: int, slide_seconds: int | None = None) -> Column:
    """Epoch-aligned start of the (last) window that holds ``ts``."""
    step = slide_seconds or size_seconds
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step * 1_000_000)))
