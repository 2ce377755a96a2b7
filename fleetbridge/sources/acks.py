"""Acknowledgement files from bom devices (``DEV_<reply>_ANS.csv``).

The first line is a header. Each further line holds, by position: reply
code, status (``9`` is an error), source line, message and applied count. A
device may write lines for another reply code into the file; only lines for
the reply named in the file name count. Error messages carry their code in
parentheses; four codes are tolerated, every other error is fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.functions import digits_long, strip_cr
from fleetbridge.sources.landed import distinct_lines, with_device

# Path of an acknowledgement file; group 1 is the reply code (e.g. RFM001).
ACK_NAME_PATTERN = r"_DEV_([^_/]+)_ANS\.csv$"

# Error codes that do not fail the exchange: already produced, nothing to
# delete, already registered, not in master.
BENIGN_CODES = ("400040", "500030", "500050", "500060")

# The code between the first '(' and the next ')', when '(' comes before any ')'.
ERROR_CODE_PATTERN = r"^[^()]*\(([^)]*)\)"


def ack_files(lines: DataFrame) -> DataFrame:
    """Lines of acknowledgement files (never ``.tmp``), with the file's reply code."""
    df = lines.filter(F.col("file_path").rlike(ACK_NAME_PATTERN))
    return (distinct_lines(df)
            .withColumn("file_reply", F.regexp_extract("file_path", ACK_NAME_PATTERN, 1)))


def error_code(message) -> F.Column:
    m = F.col(message) if isinstance(message, str) else message
    return F.when(m.rlike(ERROR_CODE_PATTERN),
                  F.regexp_extract(m, ERROR_CODE_PATTERN, 1)).otherwise(F.lit(""))


def parse_acks(lines: DataFrame, benign=BENIGN_CODES) -> DataFrame:
    """Kept acknowledgement lines, classified as summary, benign or fatal.

    Returns the parsed fields plus ``source_text`` (the raw source-line
    field) and ``landed_at``.
    """
    df = ack_files(lines).filter(F.col("line_no") != 1)
    f = F.split(strip_cr("line"), ",", -1)
    df = df.select("file_path", "line_no", "landed_at", "file_reply",
                   F.get(f, 0).alias("reply_code"), F.get(f, 1).alias("status"),
                   F.get(f, 2).alias("source_text"), F.get(f, 3).alias("message"),
                   F.get(f, 4).alias("applied_text"))
    df = df.filter(F.col("reply_code") == F.col("file_reply"))
    is_error = F.col("status") == "9"
    code = F.when(is_error, error_code("message"))
    kind = (F.when(~is_error | F.col("status").isNull(), F.lit("summary"))
            .when(code.isin(*benign), F.lit("benign")).otherwise(F.lit("fatal")))
    df = with_device(df).select(
        "file_path", "line_no", "area", "device_id", "reply_code", "status",
        digits_long("source_text").try_cast("int").alias("source_line"), "message",
        digits_long("applied_text").alias("applied_count"),
        code.alias("error_code"), kind.alias("kind"), "source_text", "landed_at")
    return df
