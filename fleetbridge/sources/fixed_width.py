"""Fixed-width production actuals (``LCU0301.TXT`` from terminated devices).

Each line is 128 characters holding 32 fields at fixed zero-based offsets.
Characters after the 128th are ignored. A line shorter than 128 characters
makes the whole file unreadable, so such a file is rejected with all its
lines. Slices are untrimmed text; numbers are read only when every character
is a digit and dates ``yyMMdd`` are read as 20yy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbridge.functions import digits_long, strip_trailing_cr, yymmdd_date
from fleetbridge.sources.landed import distinct_lines, files_named, with_device

RECORD_WIDTH = 128
FILE_SUFFIX = "_LCU0301.TXT"


@dataclass(frozen=True)
class Field:
    name: str
    offset: int
    width: int
    kind: str = "text"  # text | long | yymmdd


# The device's actuals record: name, zero-based offset, width and type of each
# of its 32 fields, in record order.
ACTUALS_LAYOUT = (
    Field("shift_no", 0, 2),
    Field("product_id", 2, 6),
    Field("machine_no", 8, 2),
    Field("store_id", 10, 6),
    Field("unit_price", 16, 5, "long"),
    Field("cost", 21, 4, "long"),
    Field("close_flag", 25, 1),
    Field("opening", 26, 3),
    Field("actual_qty", 29, 4, "long"),
    Field("actual_weight", 33, 8, "long"),
    Field("pricing_mode", 41, 1),
    Field("special_price_flag", 42, 1),
    Field("actual_amount", 43, 8, "long"),
    Field("process_date", 51, 6, "yymmdd"),
    Field("process_flag", 57, 1),
    Field("department_no", 58, 3),
    Field("barcode", 61, 8),
    Field("actual_flag", 69, 1),
    Field("special_price", 70, 5, "long"),
    Field("instructed_qty", 75, 4, "long"),
    Field("process_hour", 79, 2),
    Field("expiry_date", 81, 6, "yymmdd"),
    Field("expiry_hour", 87, 2),
    Field("label_start", 89, 6),
    Field("label_end", 95, 6),
    Field("fixed_price_mark", 101, 1),
    Field("discount_mode", 102, 1),
    Field("calculated_weight", 103, 8, "long"),
    Field("label_weight", 111, 8, "long"),
    Field("remaining_qty", 119, 4, "long"),
    Field("serial_no", 123, 4, "long"),
    Field("system_type", 127, 1),
)

# Fields the decoded actuals table exposes, in output order.
DECODED_FIELDS = (
    "shift_no", "product_id", "machine_no", "store_id", "unit_price", "actual_qty",
    "actual_weight", "pricing_mode", "actual_amount", "process_date", "barcode",
    "instructed_qty", "expiry_date", "label_start", "label_end", "system_type",
)


def field_expr(text, field: Field):
    raw = F.substring(text, field.offset + 1, field.width)
    if field.kind == "long":
        return digits_long(raw)
    if field.kind == "yymmdd":
        return yymmdd_date(raw)
    return raw


def record_lines(lines: DataFrame) -> DataFrame:
    """The non-empty lines of fixed-width files, with ``text``: the line without its trailing CR."""
    return files_named(lines, FILE_SUFFIX).withColumn("text", strip_trailing_cr("line")).filter("text <> ''")


def damaged_files(lines: DataFrame) -> DataFrame:
    """``file_path`` of the fixed-width files that hold a short line."""
    return record_lines(lines).filter(F.length("text") < RECORD_WIDTH).select("file_path").distinct()


def record_fields(layout=ACTUALS_LAYOUT, fields=DECODED_FIELDS) -> dict[str, Column]:
    """The typed fields of a whole line in ``text``."""
    by_name = {f.name: f for f in layout}
    return {name: field_expr(F.col("text"), by_name[name]) for name in fields}


def decode_fixed_width(lines: DataFrame, layout=ACTUALS_LAYOUT,
                       fields=DECODED_FIELDS, on_error: str = "file") -> DataFrame:
    """Decode landed fixed-width lines into typed fields.

    ``lines`` has the landed-lines shape. Output: one row per non-empty line of
    every ``_LCU0301.TXT`` file, with ``text`` (the line without its trailing CR),
    ``landed_at``, device, the decoded ``fields`` and ``reject_reason``.
    ``on_error='file'`` rejects a whole file holding a short line
    (``short_line``); ``'row'`` rejects only the short line itself.
    """
    df = distinct_lines(record_lines(lines))
    short = F.length("text") < RECORD_WIDTH
    if on_error == "file":
        bad = F.max(short.cast("int")).over(Window.partitionBy("file_path")) == 1
    else:
        bad = short
    df = df.withColumn("reject_reason", F.when(bad, F.lit("short_line")))
    ok = F.col("reject_reason").isNull()
    decoded = {name: F.when(ok, field) for name, field in record_fields(layout, fields).items()}
    df = with_device(df).withColumns(decoded)
    return df.select("file_path", "line_no", "area", "device_id", *fields,
                     "reject_reason", "text", "landed_at")
