"""Strict parsing of sale-date text.

A valid date is a real calendar date 'YYYY-MM-DD', optionally followed by
' hh:mm' or ' hh:mm:ss' with a valid time.  Anything else parses to null
rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?$"


def parse_sale_date(text: Column) -> Column:
    """The timestamp (without time zone) of a valid date text, else null.

    One pattern test fixes every field's position, so the fields are plain
    substrings; an impossible day, month or time gives null.
    """
    def field(pos, length):
        return F.substring(text, pos, length).cast("int")

    n = F.length(text)
    hour = F.when(n >= 16, field(12, 2)).otherwise(F.lit(0))
    minute = F.when(n >= 16, field(15, 2)).otherwise(F.lit(0))
    second = F.when(n == 19, field(18, 2)).otherwise(F.lit(0))
    time_ok = (hour <= 23) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), hour, minute,
                                  second.cast("decimal(16,6)"))
    return F.when(text.rlike(_DATE_TEXT) & time_ok, ts)


def is_valid_sale_date(text: Column) -> Column:
    return parse_sale_date(text).isNotNull()


def sale_year(text: Column) -> Column:
    return F.year(parse_sale_date(text)).cast("int")


def year_start(year: Column) -> Column:
    """1 January of ``year`` as a date."""
    return F.make_date(year, F.lit(1), F.lit(1))
