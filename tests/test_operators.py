"""Operators against brute-force versions on small generated inputs."""

from __future__ import annotations

import math
import random

import pytest
from helpers import ts
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbridge.operators.asof import next_at_or_after
from fleetbridge.operators.commands import rank_commands
from fleetbridge.operators.stats import exact_percentiles


@pytest.mark.parametrize("inclusive,bucket", [(True, None), (False, None), (True, 7),
                                              (False, 7)])
def test_as_of_matches_brute_force(spark, inclusive, bucket):
    rnd = random.Random(7)
    left = [(i, rnd.choice("ab"), rnd.randint(0, 50)) for i in range(300)]
    right = [(j, rnd.choice("ab"), rnd.randint(0, 50), f"p{rnd.randint(0, 9)}")
             for j in range(200)]
    left.append((999, "a", None))
    ldf = spark.createDataFrame(left, "lid long, k string, t long")
    rdf = spark.createDataFrame(right, "rid long, k string, t2 long, tb string")
    got = {r.lid: r.m_rid for r in
           next_at_or_after(ldf, rdf, ["k"], "t", "t2", ["tb", "rid"], ["rid"], prefix="m_",
                            inclusive=inclusive, bucket=bucket).collect()}
    for lid, k, t in left:
        if t is None:
            assert got[lid] is None
            continue
        cands = [(t2, tb, rid) for rid, k2, t2, tb in right
                 if k2 == k and (t2 >= t if inclusive else t2 > t)]
        want = min(cands)[2] if cands else None
        assert got[lid] == want, (lid, k, t)


def test_exact_percentiles_match_nearest_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", "z", None]), float(rnd.randint(0, 1000))) for _ in range(5000)]
    rows += [("x", None)] * 10
    rows += [("hot", float(v)) for v in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.p50, r.p95) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        want = tuple(vals[max(1, math.ceil(len(vals) * p)) - 1] for p in (0.5, 0.95))
        assert got[g] == want, g


def test_rank_example_and_classes(spark):
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("command_id", T.LongType()), ("seq", T.LongType()), ("area", T.StringType()),
        ("device_id", T.StringType()), ("order_type", T.StringType()),
        ("created_at", T.TimestampType())]])
    rows = [(1, 1, "A", "D", "11", ts(1)), (2, 2, "A", "D", "12", ts(1)),
            (3, 3, "A", "D", "15", ts(1)), (4, 4, "A", "D", " 15", ts(1)),
            (5, 5, "A", "D", "HST0021", ts(1)), (6, 6, "A", "D", "20", ts(1))]
    got = {r.command_id: (r["class"], r.pass_no, r.rank)
           for r in rank_commands(spark.createDataFrame(rows, schema)).collect()}
    assert got[6] == (1, 1, 1)
    assert got[1] == (5, 1, 2) and got[3] == (6, 1, 3) and got[2] == (5, 2, 4)
    assert got[4] == (None, None, None) and got[5] == (None, None, None)


def test_routes_cover_every_command_type(spark):
    from fleetbridge.operators.routes import route_rows

    rows = route_rows()
    term14 = [r[5] for r in sorted(rows, key=lambda r: r[3]) if r[0] == "terminated" and r[2] == "14"]
    assert term14 == ["HST0031.TXT", "HST0033.TXT", "HST0032.TXT", "HST0030.TXT", "HST0027.TXT"]
    bom = {(r[2], r[5], r[6]) for r in rows if r[0] == "bom"}
    assert ("20", "DEV_SFD002.csv", "DEV_RFD100.csv") in bom
    assert ("120", "DEV_SFD003.csv", "DEV_RFD003_ANS.csv") in bom
    assert ("111", "DEV_SFM001.csv", "DEV_RFM001_ANS.csv") in bom


def test_reply_names(spark):
    from fleetbridge.operators.replies import reply_name

    names = ["HST0021.TXT", "HST0201.TXT", "DEV_SFM001.csv", "DEV_SFD002.csv", "OTHER"]
    df = spark.createDataFrame([(n,) for n in names], ["f"])
    got = [r.r for r in df.select(reply_name(F.col("f")).alias("r")).collect()]
    assert got == ["HST0021.LCU", "LCU0301.TXT", "DEV_RFM001_ANS.csv", "DEV_RFD100.csv", None]


def test_settle_leaves_settled_commands(spark):
    from fleetbridge.operators.commands import settle

    schema = ("command_id long, status int, memo string, settled_at timestamp, "
              "order_type string")
    cmds = spark.createDataFrame([(1, 1, None, None, "11"), (2, 1, None, None, "11"),
                                  (3, 2, None, ts(2), "11"), (4, 1, None, None, "11")], schema)
    outcomes = spark.createDataFrame([(1, ""), (2, "x" * 250), (3, "late error")],
                                     "command_id long, error string")
    got = {r.command_id: (r.status, r.memo) for r in settle(cmds, outcomes, ts(9)).collect()}
    assert got[1] == (2, None) and got[2] == (3, "x" * 200)
    assert got[3] == (2, None) and got[4] == (1, None)


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_bucketed_row_number_matches_window(spark, width):
    from pyspark.sql import Window

    from fleetbridge.operators.stats import bucketed_row_number

    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), i, rnd.randint(0, 40)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, k long")
    got = bucketed_row_number(df, ["g"], ["k", "id"], F.floor(F.col("k") / width), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
