"""Column functions: text cleaning and time handling as native expressions."""

from .text import (
    blank_to_null,
    is_numeric,
    map_to_null,
    normalize_key,
    normalize_value,
    squeeze_space,
    strip_space,
    zip5,
)
from .times import (
    date_tag,
    date_trunc_text,
    epoch_nanos,
    floor_instant,
    floor_time,
    format_wall_clock,
    offset_text,
    parse_wall_clock,
    time_batch,
    utc_wall_clock,
    wall_clock_to_utc,
    zone_wall_clock,
)

__all__ = [
    "blank_to_null", "is_numeric", "map_to_null", "normalize_key", "normalize_value",
    "squeeze_space", "strip_space", "zip5", "date_tag", "date_trunc_text", "epoch_nanos",
    "floor_instant", "floor_time", "format_wall_clock", "offset_text", "parse_wall_clock",
    "utc_wall_clock", "wall_clock_to_utc", "zone_wall_clock",
]
