"""Tracking request files from awaiting to done as file events stream in.

Events are grouped by device and reply channel (a request file and the reply
it waits for share a channel). Each group keeps the events it may still need
in state and finalises a request once the event-time watermark passes its
deadline: by then every event that could decide it has arrived. A request
not done within the deadline is 'timed_out'.

The rules per request are those of the batch reply matching: the window runs
to the next send of the same file, ``.LCU`` replies must appear within 30
seconds and are done when they vanish, other replies are done when they
appear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetbridge.operators.replies import TRANSIENT_WAIT_SECONDS, reply_name

DEADLINE_SECONDS = 600

OUTPUT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("done_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("event_ids", T.ArrayType(T.LongType())),
    T.StructField("kinds", T.ArrayType(T.StringType())),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("ts_us", T.ArrayType(T.LongType())),
])

EVENT_COLUMNS = ["event_id", "kind", "file_name", "ts"]


def channel_events(file_events: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Events with their channel, copies removed within the lateness bound."""
    ev = (file_events.withWatermark("ts", lateness)
          .dropDuplicatesWithinWatermark(["event_id"]))
    channel = F.when(F.col("kind") == "sent", reply_name("file_name")).otherwise(F.col("file_name"))
    known = F.col("kind").isin("sent", "appeared", "vanished")
    return ev.filter(known).withColumn("channel", channel).filter(F.col("channel").isNotNull())


def _first(times: np.ndarray, start: int, end: int | None) -> int | None:
    """The first of the sorted times from ``start`` on and before ``end``."""
    at = np.searchsorted(times, start)
    return int(times[at]) if at < len(times) and (end is None or times[at] < end) else None


def decide(sent_us: int, window_end_us: int | None, reply: str, appeared: np.ndarray,
           vanished: np.ndarray) -> tuple[int | None, str]:
    """(done_at in microseconds or None, state) of one request, from the channel's sorted event times."""
    appeared_at = _first(appeared, sent_us, window_end_us)
    state, done = "done", appeared_at
    if reply.endswith(".LCU"):
        latest = sent_us + TRANSIENT_WAIT_SECONDS * 1_000_000
        if appeared_at is None or appeared_at > latest:
            state, done = "assumed", latest
        else:
            done = _first(vanished, appeared_at + 1, window_end_us)
    if done is None or done > sent_us + DEADLINE_SECONDS * 1_000_000:
        return None, "timed_out"
    return done, state


def track_channel(key: tuple, batches: Iterator[pd.DataFrame],
                  state: GroupState) -> Iterator[pd.DataFrame]:
    """Finalise the requests of one (area, device, channel) whose deadline passed."""
    area, device_id, channel = key
    frames = [b[EVENT_COLUMNS] for b in batches]
    new = pd.concat(frames) if frames else pd.DataFrame(columns=EVENT_COLUMNS)
    new = pd.DataFrame({
        "event_id": new["event_id"].astype("int64"),
        "kind": new["kind"].astype(str),
        "file_name": new["file_name"].astype(str),
        "ts_us": pd.to_datetime(new["ts"], utc=True).astype("int64") // 1000,
    })
    if state.exists:
        ids, kinds, names, ts = state.get
        old = pd.DataFrame({"event_id": ids, "kind": kinds, "file_name": names, "ts_us": ts})
        events = pd.concat([old, new], ignore_index=True)
    else:
        events = new
    events = events.drop_duplicates("event_id").sort_values(["ts_us", "event_id"])
    watermark_us = state.getCurrentWatermarkMs() * 1000
    times = {kind: events.loc[events["kind"] == kind, "ts_us"].to_numpy() for kind in ("appeared", "vanished")}
    out_rows, open_sent, next_send = [], [], {}
    # Backwards, so that the next send of the same file is known.
    for r in reversed(list(events[events["kind"] == "sent"].itertuples(index=False))):
        window_end = next_send.get(r.file_name)
        next_send[r.file_name] = r.ts_us
        if r.ts_us + DEADLINE_SECONDS * 1_000_000 >= watermark_us:
            open_sent.append(r.ts_us)
            continue
        done, st = decide(r.ts_us, window_end, channel, times["appeared"], times["vanished"])
        out_rows.append((r.event_id, area, device_id, r.file_name,
                         pd.Timestamp(r.ts_us, unit="us", tz="UTC"),
                         None if done is None else pd.Timestamp(done, unit="us", tz="UTC"), st))
    finalized = {row[0] for row in out_rows}
    keep_from = min([watermark_us] + open_sent)
    remaining = events[(events["ts_us"] >= keep_from) & ~events["event_id"].isin(finalized)]
    if len(remaining):
        state.update((remaining["event_id"].tolist(), remaining["kind"].tolist(),
                      remaining["file_name"].tolist(), remaining["ts_us"].tolist()))
        if open_sent:
            wake_ms = (min(open_sent) + DEADLINE_SECONDS * 1_000_000) // 1000 + 1
        else:
            # Nothing to decide yet: wake once the watermark passes these events to drop them.
            wake_ms = int(remaining["ts_us"].max()) // 1000 + 1
        state.setTimeoutTimestamp(max(wake_ms, state.getCurrentWatermarkMs() + 1))
    else:
        state.remove()
    if out_rows:
        yield pd.DataFrame(out_rows, columns=[f.name for f in OUTPUT_SCHEMA.fields])


def track_replies(file_events: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Streaming request outcomes (append mode): one row per finalised request."""
    from fleetbridge.session import ship_package

    ship_package(file_events.sparkSession)
    ev = channel_events(file_events, lateness)
    return (ev.groupBy("area", "device_id", "channel")
            .applyInPandasWithState(track_channel, OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))
