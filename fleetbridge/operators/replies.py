"""Pairing request files with the device's reply.

A request file is 'sent'; the device answers with a reply file that
'appears' and, for comma-terminated devices, 'vanishes' once the device has
taken the request in. A request's window runs from its send time to the next
send of the same file name to the same device. Replies older than the
request are stale and ignored.

Waiting for a ``.LCU`` reply (mode 1): if it appears within 30 seconds the
request is done when it vanishes; if it does not appear within 30 seconds the
device is assumed to have consumed the request at once. Other replies (mode
0) are done when they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.operators.asof import next_at_or_after, next_in_group

DEVICE_KEY = ["area", "device_id"]
TRANSIENT_WAIT_SECONDS = 30

# Replies that do not follow the general naming rule: request -> reply.
REPLY_EXCEPTIONS = {"HST0201.TXT": "LCU0301.TXT", "DEV_SFD002.csv": "DEV_RFD100.csv"}


def reply_name(file_name="file_name") -> F.Column:
    """The reply a request file waits for; null for names that expect none."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    general = (F.when(f.rlike(r"^[^/]+\.TXT$"), F.regexp_replace(f, r"\.TXT$", ".LCU"))
               .when(f.rlike(r"^DEV_SF[^/]*\.csv$"),
                     F.regexp_replace(F.regexp_replace(f, r"^DEV_SF", "DEV_RF"),
                                      r"\.csv$", "_ANS.csv")))
    expr = general
    for req, rep in REPLY_EXCEPTIONS.items():
        expr = F.when(f == req, F.lit(rep)).otherwise(expr)
    return expr


def request_windows(events: DataFrame) -> DataFrame:
    """'sent' events with their reply name and the next send of the same name."""
    sent = (events.filter(F.col("kind") == "sent")
            .select("event_id", *DEVICE_KEY, "file_name", "ts"))
    nxt = next_in_group(sent, DEVICE_KEY + ["file_name"], "ts", ["event_id"], ["ts"])
    return nxt.select("event_id", *DEVICE_KEY, "file_name", F.col("ts").alias("sent_at"),
                      reply_name().alias("reply_name"), F.col("next_ts").alias("window_end"))


def _in_window(c: str) -> F.Column:
    """The time when it falls before the request's window end, else null."""
    return F.when(F.col("window_end").isNull() | (F.col(c) < F.col("window_end")), F.col(c))


def match_replies(file_events: DataFrame, wait_seconds: int = TRANSIENT_WAIT_SECONDS) -> DataFrame:
    """One row per request: sent, appeared and done times, state and wait."""
    events = file_events.dropDuplicates(["event_id"])
    reqs = request_windows(events)
    replies = events.select(*DEVICE_KEY, F.col("file_name").alias("reply_name"), "kind", "ts",
                            "event_id")
    appeared = replies.filter(F.col("kind") == "appeared")
    vanished = replies.filter(F.col("kind") == "vanished")
    m = next_at_or_after(reqs, appeared, DEVICE_KEY + ["reply_name"], "sent_at", "ts",
                         ["event_id"], ["ts"], prefix="appeared_")
    m = m.withColumn("appeared_at", _in_window("appeared_ts")).drop("appeared_ts")
    m = next_at_or_after(m, vanished, DEVICE_KEY + ["reply_name"], "appeared_at", "ts",
                         ["event_id"], ["ts"], prefix="vanished_", inclusive=False)
    m = m.withColumn("vanished_at", _in_window("vanished_ts")).drop("vanished_ts")
    transient = F.col("reply_name").endswith(".LCU")
    deadline = F.col("sent_at") + F.make_dt_interval(secs=F.lit(wait_seconds))
    quick = F.col("appeared_at").isNotNull() & (F.col("appeared_at") <= deadline)
    done_at = (F.when(transient & quick, F.col("vanished_at"))
               .when(transient, deadline)
               .otherwise(F.col("appeared_at")))
    state = (F.when(transient & ~quick, F.lit("assumed"))
             .when(done_at.isNotNull(), F.lit("done")).otherwise(F.lit("pending")))
    out = m.withColumns({"done_at": done_at, "state": state})
    wait = (F.unix_micros("done_at") - F.unix_micros("sent_at")) / 1e6
    return out.withColumn("wait_seconds", F.when(F.col("state") != "pending", wait))
