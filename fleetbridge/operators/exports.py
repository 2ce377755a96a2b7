"""Building the files sent down to devices.

Two device dialects take different layouts:

* ``terminated`` devices read comma-terminated text: every cell, the last one
  included, is followed by a comma; lines end with LF; no header, no quoting.
* ``bom`` devices read UTF-8 CSV: the bytes EF BB BF and one LF come first,
  then the rows, cells separated by commas, no quoting.

Lines are rendered as JVM expressions (``array_join`` of cell arrays), numbered
within their file by a window over the file key, and written by the keyed
file sink. A cell holding a comma, CR or LF would corrupt its line, so such
rows are rejected before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbridge.functions import has_separator, trim_unicode

REVISION_KEY = ["area", "device_id", "order_no", "product_code", "store_code", "shift_no"]
INSTRUCTION_ORDER = ["store_seq", "store_code", "product_code", "shift_no"]
FILE_KEY = ["area", "device_id", "order_no"]

TERMINATED_INSTRUCTION_FILE = "HST0023.TXT"
BOM_INSTRUCTION_FILE = "DEV_SFD001.csv"

# Bytes that open every bom file: the UTF-8 byte-order mark and one LF.
BOM_PREAMBLE = b"\xef\xbb\xbf\n"


def latest_instructions(instructions: DataFrame) -> DataFrame:
    """The latest revision of each instruction key (largest updated_at, then id)."""
    w = Window.partitionBy(*REVISION_KEY).orderBy(F.col("updated_at").desc(),
                                                  F.col("instruction_id").desc())
    return (instructions.withColumn("_rev", F.row_number().over(w))
            .filter(F.col("_rev") == 1).drop("_rev"))


def _yyyymmdd(c):
    return F.date_format(c, "yyyyMMdd")


def terminated_instruction_cells(shelf_days="shelf_days") -> F.Column:
    """The 30 cells of a comma-terminated instruction line."""
    cells = [None] * 30
    cells[0] = F.lit("CS")
    cells[1] = F.col("shift_no")
    cells[2] = F.col("product_code")
    cells[3] = F.col("store_code")
    cells[4] = F.coalesce(F.col("weight_price"), F.col("pack_price"))
    cells[7] = F.col("qty")
    cells[11] = F.col("pricing_mode")
    cells[17] = F.concat(F.lit("20"), F.col("product_code"), F.lit("0000"))
    cells[18] = _yyyymmdd(F.col("process_date"))
    cells[19] = F.col(shelf_days)
    return _cells(cells)


def bom_instruction_cells() -> F.Column:
    """The 28 cells of a bom instruction line (action 2: upsert)."""
    cells = [None] * 28
    cells[0] = F.lit("SFD001")
    cells[1] = F.lit("2")
    cells[3] = F.col("product_code")
    cells[4] = F.col("shift_no")
    cells[7] = _yyyymmdd(F.col("delivery_date"))
    cells[8] = _yyyymmdd(F.col("process_date"))
    cells[9] = F.col("store_code")
    cells[11] = F.col("store_seq")
    cells[14] = F.col("pricing_mode")
    cells[15] = F.col("qty")
    cells[16] = F.col("weight_price")
    cells[17] = F.col("pack_price")
    return _cells(cells)


def _cells(cells) -> F.Column:
    return F.array(*[F.lit(None).cast("string") if c is None else c.cast("string")
                     for c in cells])


def join_cells(cells, terminated: bool) -> F.Column:
    """Render a cell array as a line; null cells become empty."""
    joined = F.array_join(cells, ",", "")
    return F.concat(joined, F.lit(",")) if terminated else joined


def number_lines(df: DataFrame, file_key, order) -> DataFrame:
    """``line_no`` 1, 2, ... within each file by ``order``."""
    w = Window.partitionBy(*file_key).orderBy(*order)
    return df.withColumn("line_no", F.row_number().over(w).cast("int"))


def mark_deletes(cells, action: str = "3") -> F.Column:
    """Delete rows: cell 2 (the action) set to 3, every cell trimmed."""
    return F.transform(cells, lambda x, i: F.when(i == 1, F.lit(action))
                       .otherwise(trim_unicode(x)))


def separator_reason(*cols) -> F.Column:
    """'separator_in_<col>' for the first cell holding a comma, CR or LF."""
    reason = F.lit(None).cast("string")
    for c in reversed(cols):
        reason = F.when(has_separator(c), F.lit(f"separator_in_{c}")).otherwise(reason)
    return reason


def delete_cells(cells) -> F.Column:
    """Cells of a master's delete line: separators become blanks, so every row can be deleted."""
    return mark_deletes(F.transform(cells, lambda c: F.regexp_replace(c, "[,\r\n]", " ")))


def _placed(width: int, cells: dict[int, F.Column]) -> F.Column:
    """``width`` cells, empty but for those given by position (from 1)."""
    return _cells([cells.get(k) for k in range(1, width + 1)])


def bom_product_cells() -> F.Column:
    """The 85 cells of a product in the bom layout; the name and label share the last one."""
    def price(mode: str) -> F.Column:
        return F.when(F.col("pricing_mode") == mode, F.col("unit_price").cast("string")).otherwise("0")

    label = F.when(F.col("label_text") != "", F.concat(F.lit("\uff1e"), F.col("label_text")))
    return _placed(85, {
        1: F.lit("SFM001"), 2: F.lit("2"), 4: F.col("product_code"), 60: F.col("shelf_days"),
        64: F.col("pricing_mode"), 65: price("0"), 66: price("1"),
        85: F.concat(F.coalesce("name", F.lit("")), F.coalesce(label, F.lit("")))})


def bom_store_cells() -> F.Column:
    """The 26 cells of a store in the bom layout."""
    return _placed(26, {1: F.lit("SFM002"), 2: F.lit("2"), 3: F.col("store_code"),
                        4: F.col("name"), 7: F.col("store_seq")})


def terminated_product_cells() -> F.Column:
    return _cells([F.lit("CS"), *map(F.col, (
        "product_code", "name", "unit_price", "pricing_mode", "shelf_days", "tare_g", "label_text"))])


def terminated_store_cells() -> F.Column:
    return _cells([F.lit("CS"), *map(F.col, ("store_code", "name", "store_seq", "route_code"))])
