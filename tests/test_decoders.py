"""Decoding uploaded files: the awkward cases devices produce.

Every line below is made up for the tests, the deliberately broken ones included.
"""

from __future__ import annotations

from helpers import fw_line, landed, ts, workspace
from pyspark.sql import functions as F

from fleetbridge.operators.actuals import consolidated_actuals, control_totals
from fleetbridge.sources.acks import parse_acks
from fleetbridge.sources.audit import audit_events
from fleetbridge.sources.fixed_width import decode_fixed_width
from fleetbridge.sources.positional_csv import decode_positional_csv

FW = "inbox/A01/D0001/20240105101500_0000000000000001_LCU0301.TXT"
FW_SHORT = "inbox/A01/D0001/20240105111500_0000000000000002_LCU0301.TXT"
CSV = "inbox/A02/D0002/20240105101500_0000000000000003_RFD100.csv"


def test_fixed_width_fields_and_rejects(spark):
    good = fw_line(product_id="000123", store_id="004567", actual_qty="12", unit_price="150",
                   actual_amount="1800", pricing_mode="1")
    lines = landed(spark, [
        (FW, [good + "\r",                          # CRLF file: one CR removed
              good + "EXTRA",                       # past column 128: ignored
              "",                                   # blank line: dropped
              fw_line(actual_qty="  7 ", process_date="241332")], ts(5)),
        (FW_SHORT, [good, good[:127]], ts(5, 1)),   # one short line rejects the file
        (FW + ".tmp", [good], ts(5, 2)),            # partial upload: not read
    ])
    rows = {(r.file_path, r.line_no): r for r in decode_fixed_width(lines).collect()}
    assert set(rows) == {(FW, 1), (FW, 2), (FW, 4), (FW_SHORT, 1), (FW_SHORT, 2)}
    r = rows[(FW, 1)]
    assert (r.area, r.device_id, r.product_id, r.store_id) == ("A01", "D0001", "000123", "004567")
    assert (r.actual_qty, r.unit_price, r.actual_amount, r.pricing_mode) == (12, 150, 1800, "1")
    assert str(r.process_date) == "2024-01-05" and r.reject_reason is None
    assert rows[(FW, 2)].product_id == "000123"
    blank = rows[(FW, 4)]
    assert blank.actual_qty is None and blank.process_date is None
    assert {rows[(FW_SHORT, i)].reject_reason for i in (1, 2)} == {"short_line"}
    assert rows[(FW_SHORT, 1)].product_id is None


def test_csv_fields_and_rejects(spark):
    header = ",".join(f"{i:04d}:" for i in range(1, 37))
    row = "RFD100,1,000123,004567,1,20240105,10,2500,300,30,0,101500"
    lines = landed(spark, [(CSV, [header, row + "\r", row + ',"x', "", ",".join(["a"] * 37),
                                  "RFD100,1,000124,004567,1,20240230,1x,,3,30"], ts(5))])
    rows = {r.line_no: r for r in decode_positional_csv(lines).collect()}
    assert set(rows) == {2, 3, 5, 6}
    assert rows[2].field_count == 12 and rows[2].actual_weight == 2500
    assert rows[2].label_start == "101500" and rows[2].reject_reason is None
    assert rows[3].field_count == 13 and rows[3].fields[-1] == '"x'
    assert rows[5].reject_reason == "too_many_fields" and rows[5].product_id is None
    r = rows[6]
    assert r.process_date is None and r.actual_qty is None and r.actual_weight is None
    assert r.pricing_mode is None and r.label_start is None


def test_recollected_lines_count_once(spark):
    a = fw_line(product_id="000001", actual_qty="5")
    b = fw_line(product_id="000002", actual_qty="7")
    first = "inbox/A01/D0001/20240105101500_00000000000000aa_LCU0301.TXT"
    again = "inbox/A01/D0001/20240106101500_00000000000000bb_LCU0301.TXT"
    lines = landed(spark, [(first, [a, a, b], ts(5)), (again, [a, b, a, a], ts(6))])
    ws = workspace(spark, [(1, "A01", "D0001", "B1", ts(1)), (2, "A01", "D0001", "B2", ts(1))])
    kept = consolidated_actuals(lines, ws)
    # identities: (a,1) (a,2) (b,1) from the first file, (a,3) new in the second
    assert kept.count() == 4
    assert set(kept.select("order_no").distinct().toPandas()["order_no"]) == {"B1"}
    totals = {r.product_id: r.packs for r in control_totals(kept).collect()}
    assert totals == {"000001": 15, "000002": 7}
    kept_again = consolidated_actuals(lines.unionByName(lines), ws)
    assert kept_again.count() == 4


def test_acks_classification(spark):
    path = "inbox/A03/D0003/20240105101500_0000000000000004_DEV_RFM001_ANS.csv"
    lines = landed(spark, [(path, [
        "reply_code,status,source_line,message,applied_count",
        "RFM001,9,12,(500050) already registered,0",
        "RFM001,9,13,(510000) checksum,0",
        "RFM999,9,14,(510000) other reply,0",
        "RFM001,9,15,no code here,0",
        "RFM001,0,0,completed,42\r",
    ], ts(5))])
    rows = {r.line_no: r for r in parse_acks(lines).collect()}
    assert set(rows) == {2, 3, 5, 6}
    assert (rows[2].kind, rows[2].error_code) == ("benign", "500050")
    assert (rows[3].kind, rows[3].error_code) == ("fatal", "510000")
    assert (rows[5].kind, rows[5].error_code) == ("fatal", "")
    assert (rows[6].kind, rows[6].applied_count, rows[6].error_code) == ("summary", 42, None)


def test_audit_continuations(spark):
    path = "logs/A01/D0001/0000000000000000/20240105.txt"
    lines = landed(spark, [(path, [
        "continuation before any record",
        "10:00:00^A01^D0001^send^rows exported: 5 file HST0021.TXT",
        "  second line of that message",
        "25:00:00^A01^D0001^send^bad time is a continuation",
        "10:05:00^A01^D0001^send^msg with ^ inside",
    ], ts(5))]).drop("landed_at")
    rows = {r.line_no: r for r in audit_events(lines).collect()}
    assert rows[1].log_ts is None and rows[1].is_continuation
    assert rows[2].message == "rows exported: 5 file HST0021.TXT" and not rows[2].is_continuation
    assert rows[3].step == "send" and rows[3].log_ts == rows[2].log_ts
    assert rows[4].is_continuation and rows[4].message.startswith("25:00:00")
    assert rows[5].message == "msg with ^ inside"
    assert rows[2].log_ts.strftime("%Y-%m-%d %H:%M:%S") == "2024-01-05 10:00:00"


def test_unicode_trim(spark):
    from fleetbridge.functions import trim_unicode, unicode_padded

    df = spark.createDataFrame([("　 name\t",), ("name",), (None,)], ["s"])
    got = df.select(trim_unicode("s").alias("t"), unicode_padded("s").alias("p")).collect()
    assert [(r.t, r.p) for r in got] == [("name", True), ("name", False), (None, False)]


def test_digit_only_integers(spark):
    from fleetbridge.functions import digits_long

    df = spark.createDataFrame([("0012",), (" 12",), ("-1",), ("",), ("99999999999999999999",)],
                               ["s"])
    got = [r.v for r in df.select(digits_long("s").alias("v")).collect()]
    assert got == [12, None, None, None, None]


def test_landed_files_from_folder(spark, scratch_dir):
    import os

    from fleetbridge.sources.landed import read_landed_files

    folder = os.path.join(scratch_dir, "inbox", "A01", "D0001")
    os.makedirs(folder)
    with open(os.path.join(folder, "20240105101500_0000000000000001_LCU0301.TXT"), "wb") as f:
        f.write(b"first\r\nsecond\nthird\n")
    with open(os.path.join(folder, "x_LCU0301.TXT.tmp"), "wb") as f:
        f.write(b"partial\n")
    df = read_landed_files(spark, os.path.join(scratch_dir, "inbox"))
    got = sorted((r.line_no, r.line) for r in df.collect())
    assert got == [(1, "first\r"), (2, "second"), (3, "third")]
    assert df.filter(F.col("file_path").endswith(".tmp")).count() == 0
