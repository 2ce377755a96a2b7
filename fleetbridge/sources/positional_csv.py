"""Positional CSV production actuals (``RFD100.csv`` from bom devices).

The first line of a file is a header (field names, coded ``NNNN:`` fields or
blank) and is skipped. CRs are removed everywhere, empty lines are skipped and
every comma separates fields: there is no quoting and nothing is trimmed.
Fields are positional; rows with more than 36 fields would overwrite the
lineage columns of the staging table and are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbridge.functions import digits_long, strip_cr, yyyymmdd_date
from fleetbridge.sources.landed import distinct_lines, files_named, with_device

FILE_SUFFIX = "_RFD100.csv"
MAX_FIELDS = 36

# Named views of positional fields: name, 1-based position, type.
CSV_ACTUALS_FIELDS = (
    ("product_id", 3, "text"),
    ("store_id", 4, "text"),
    ("shift_no", 5, "text"),
    ("process_date", 6, "yyyymmdd"),
    ("actual_qty", 7, "long"),
    ("actual_weight", 8, "long"),
    ("actual_amount", 9, "long"),
    ("unit_price", 10, "long"),
    ("pricing_mode", 11, "text"),
    ("label_start", 12, "text"),
)


def split_fields(text) -> F.Column:
    """Split on every comma, keeping empty and trailing fields."""
    return F.split(text, ",", -1)


def data_lines(lines: DataFrame) -> DataFrame:
    """The non-empty lines below the header of CSV files, with ``text``: the line without CRs."""
    return (files_named(lines, FILE_SUFFIX).filter(F.col("line_no") != 1)
            .withColumn("text", strip_cr("line")).filter(F.col("text") != ""))


def typed_views(values: Column, fields=CSV_ACTUALS_FIELDS) -> dict[str, Column]:
    """The named views of a line's positional ``values``."""
    views = {}
    for name, pos, kind in fields:
        raw = F.get(values, pos - 1)
        if kind == "long":
            raw = digits_long(raw)
        elif kind == "yyyymmdd":
            raw = yyyymmdd_date(raw)
        views[name] = raw
    return views


def decode_positional_csv(lines: DataFrame, fields=CSV_ACTUALS_FIELDS,
                          max_fields: int = MAX_FIELDS) -> DataFrame:
    """Split landed CSV actuals lines into positional fields with typed views.

    Output: one row per data line of every ``_RFD100.csv`` file with
    ``field_count``, ``fields``, ``reject_reason`` ('too_many_fields'), the
    typed views (null on rejected rows or missing fields), ``text`` (the
    line without CRs) and ``landed_at``.
    """
    df = (distinct_lines(data_lines(lines))
            .withColumn("fields", split_fields(F.col("text")))
            .withColumn("field_count", F.size("fields").cast("int"))
            .withColumn("reject_reason",
                        F.when(F.col("field_count") > max_fields, F.lit("too_many_fields"))))
    ok = F.col("reject_reason").isNull()
    views = {name: F.when(ok, view) for name, view in typed_views(F.col("fields"), fields).items()}
    df = with_device(df).withColumns(views)
    return df.select("file_path", "line_no", "area", "device_id", "field_count", "fields",
                     "reject_reason", *[f[0] for f in fields], "text", "landed_at")
