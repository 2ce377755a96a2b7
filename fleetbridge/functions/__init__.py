"""Column expressions shared by the operators (all JVM-side built-ins)."""

from fleetbridge.functions.text import (
    area_of,
    base_name,
    device_of,
    digits_long,
    has_separator,
    hhmmss_valid,
    label_time,
    path_part,
    strip_cr,
    strip_trailing_cr,
    trim_unicode,
    unicode_padded,
    yymmdd_date,
    yyyymmdd_date,
)

__all__ = [
    "area_of", "base_name", "device_of", "digits_long", "has_separator",
    "hhmmss_valid", "label_time", "path_part", "strip_cr", "strip_trailing_cr",
    "trim_unicode", "unicode_padded", "yymmdd_date", "yyyymmdd_date",
]
