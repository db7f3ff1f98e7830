"""Scalar Column helpers shared by every job."""

from chargewise.functions.keys import (
    composite_key,
    date_parts,
    normalize_key,
    parse_day,
    path_segment,
    priced_amount,
    rewrite_alias,
    unit_rate,
    utc_date,
    utc_time,
)
