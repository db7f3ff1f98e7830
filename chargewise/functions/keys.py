"""Column expressions for keys, days and rates.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter-name aliases applied to scraped meter names before they are cleaned:
# the documentation calls some meters "... Operations via API" while the bill
# names them "... Operations via Proxy".
METER_ALIASES = (("Operations via API", "Operations via Proxy"),)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """Keep ASCII letters only, lower-cased; NULL stays NULL.

    Digits are dropped too, so 'Gen1' and 'Gen2' clean to the same key.
    """
    return F.lower(F.regexp_replace(_col(c), "[^a-zA-Z]", ""))


def composite_key(*cols) -> Column:
    """Join parts with '-', skipping NULL parts (NULL, NULL gives '')."""
    return F.concat_ws("-", *[_col(c) for c in cols])


def rewrite_alias(c, aliases=METER_ALIASES) -> Column:
    """Case-sensitive literal replacement inside a string."""
    out = _col(c)
    for old, new in aliases:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def parse_day(c) -> Column:
    """A yyyyMMdd number or string as a date; anything else gives NULL."""
    s = _col(c).cast("string")
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def path_segment(c, index: int) -> Column:
    """Zero-based element of a '/'-separated path, NULL when absent."""
    return F.get(F.split(_col(c), "/"), F.lit(index))


def unit_rate(cost, quantity) -> Column:
    """cost / quantity; NULL when the quantity is 0 and never NaN."""
    r = F.try_divide(_col(cost), _col(quantity))
    return F.when(~F.isnan(r), r)


def date_parts(c) -> tuple[Column, Column]:
    """Calendar year and month number of a date."""
    return F.year(_col(c)), F.month(_col(c))


def priced_amount(quantity, per: float, rate) -> Column:
    """quantity / per x rate, e.g. CU-seconds / 3600 x hourly rate."""
    return _col(quantity) / F.lit(float(per)) * _col(rate)


def utc_time(c) -> Column:
    """Wall clock in UTC at an instant, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))


def utc_date(c) -> Column:
    """Calendar day in UTC of an instant, whatever the session time zone."""
    return F.to_date(utc_time(c))
