"""Which files each command type sends, per device dialect and profile.

The routing table is data: one row per (dialect, profile, order type, step)
with the file sent and the reply awaited. ``profile`` null means every
profile of the dialect. It is a literal relation of a few dozen rows, so
joins against it are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# terminated sends <code>.TXT and watches <code>.LCU; clears and the purge
# are not confirmed (no reply); the collect trigger is answered by the
# actuals file. Codes per order type, in send order.
TERMINATED_SENDS = {
    "11": ["HST0021"],
    "12": ["HST0022"],
    "13": ["HST0029"],
    "14": ["HST0031", "HST0033", "HST0032", "HST0030"],
    "15": ["HST0023"],
}
TERMINATED_LITE_EXTRA = {"14": ["HST0027"]}
TERMINATED_UNCONFIRMED = {
    "111": "HST0121",
    "112": "HST0122",
    "113": "HST0129",
    "114": "HST0133",
    "115": "HST0123",
    "120": "HST0125",
}
TERMINATED_COLLECT_TRIGGER = ("HST0201", "LCU0301.TXT")
TERMINATED_COLLECT_CURSOR = "HST0124"

# bom sends DEV_<code>.csv and awaits DEV_<code with SF replaced by RF>_ANS.csv;
# the collect request is answered by the actuals file.
BOM_SENDS = {
    "11": ["SFM001"],
    "111": ["SFM001"],
    "12": ["SFM002"],
    "112": ["SFM002"],
    "13": ["SFM005"],
    "113": ["SFM005"],
    "114": ["SFM007"],
    "14": ["SFM006", "SFM007", "SFM008", "SFM009"],
    "15": ["SFD001"],
    "115": ["SFD001"],
    "120": ["SFD003"],
}
BOM_COLLECT = ("SFD002", "DEV_RFD100.csv")

ROUTE_SCHEMA = T.StructType([
    T.StructField("dialect", T.StringType()),
    T.StructField("profile", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("step_no", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("reply_name", T.StringType()),
])


def terminated_file(code: str) -> str:
    return f"{code}.TXT"


def terminated_reply(code: str) -> str:
    return f"{code}.LCU"


def bom_file(code: str) -> str:
    return f"DEV_{code}.csv"


def bom_reply(code: str) -> str:
    return f"DEV_{code.replace('SF', 'RF', 1)}_ANS.csv"


def route_rows() -> list[tuple]:
    rows = []
    for otype, codes in TERMINATED_SENDS.items():
        for i, code in enumerate(codes, 1):
            rows.append(("terminated", None, otype, i, code, terminated_file(code),
                         terminated_reply(code)))
        for j, code in enumerate(TERMINATED_LITE_EXTRA.get(otype, []), len(codes) + 1):
            rows.append(("terminated", "lite", otype, j, code, terminated_file(code),
                         terminated_reply(code)))
    for otype, code in TERMINATED_UNCONFIRMED.items():
        rows.append(("terminated", None, otype, 1, code, terminated_file(code), None))
    code, reply = TERMINATED_COLLECT_TRIGGER
    rows.append(("terminated", None, "20", 1, code, terminated_file(code), reply))
    for otype, codes in BOM_SENDS.items():
        for i, code in enumerate(codes, 1):
            rows.append(("bom", None, otype, i, code, bom_file(code), bom_reply(code)))
    code, reply = BOM_COLLECT
    rows.append(("bom", None, "20", 1, code, bom_file(code), reply))
    return rows


def forced_collect_rows() -> list[tuple]:
    """Files of the full collect forced before a purge, per dialect."""
    code, reply = TERMINATED_COLLECT_TRIGGER
    bcode, breply = BOM_COLLECT
    return [
        ("terminated", None, "20", 1, TERMINATED_COLLECT_CURSOR,
         terminated_file(TERMINATED_COLLECT_CURSOR), None),
        ("terminated", None, "20", 2, code, terminated_file(code), reply),
        ("bom", None, "20", 1, bcode, bom_file(bcode), breply),
    ]


def routes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(route_rows(), ROUTE_SCHEMA)


def forced_collect_routes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(forced_collect_rows(), ROUTE_SCHEMA)


def route_files(commands: DataFrame, route_table: DataFrame) -> DataFrame:
    """Fan commands of registered devices out to their files, ``step_no`` from 1.

    ``commands`` must carry ``dialect`` and ``profile``. Order types are
    matched exactly; commands whose type sends nothing get no rows.
    """
    r = route_table.withColumnRenamed("profile", "route_profile")
    cond = ((commands["dialect"] == r["dialect"]) & (commands["order_type"] == r["order_type"])
            & (r["route_profile"].isNull() | (r["route_profile"] == commands["profile"])))
    joined = commands.join(F.broadcast(r), cond, "inner")
    return joined.drop(r["dialect"]).drop(r["order_type"]).drop("route_profile")
