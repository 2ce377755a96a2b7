"""Files sent to devices and the ledger rows that follow, on small made-up tables and a real set."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetbridge.plans import exports, files, publish
from helpers import ts

NAMES = ("commands", "devices", "products", "stores", "instructions", "deliveries", "landed_lines",
         "file_events", "reference_masters")


@pytest.fixture(scope="module")
def made_up(spark, data_dir, tmp_path_factory):
    """One bom and one terminated device. bom: batch B1 is accepted, batch B2 refused."""
    def command(number, device, kind, day, batch=None):
        return dict(command_id=number, seq=number, area="A", device_id=device, order_no=batch,
                    order_type=kind, status=1, created_at=ts(day))

    def instruction(number, batch, qty=3):
        return dict(instruction_id=number, area="A", device_id="B", order_no=batch, product_code=f"P{number}",
                    store_code="S1", shift_no="1", qty=qty, updated_at=ts(1), store_seq=1)

    def ack(day, status):
        path = f"inbox/A/B/202401{day:02d}000000_0123456789abcdef_DEV_RFD001_ANS.csv"
        return [dict(file_path=path, line_no=n, line=line, landed_at=ts(day, 1))
                for n, line in enumerate(("header", f"RFD001,{status},7,(E0001)made up,1"), 1)]

    rows = {
        "devices": [dict(reg_id=1, area="A", device_id="B", dialect="bom", profile="standard", seq=1),
                    dict(reg_id=2, area="A", device_id="T", dialect="terminated", profile="standard", seq=2)],
        "commands": [command(1, "B", "15", 2, "B1"), command(2, "B", "15", 4, "B2"), command(3, "T", "11", 2),
                     command(4, "B", "11", 9), command(5, "B", "111", 9)],
        "products": [dict(product_code="000001", name="ham", unit_price=5, pricing_mode="1", label_text="cold"),
                     dict(product_code="000002", name="a,b"), dict(product_code="000003", name=None)],
        "instructions": [instruction(1, "B1"), instruction(2, "B2"), instruction(3, "B1", None)],
        "deliveries": [dict(delivery_id=8, area="A", device_id="B", file_code="SFM001", product_code=code,
                            state="OK", ts=ts(1)) for code in ("000002", "000003")],
        "landed_lines": ack(3, 0) + ack(5, 9),
        "file_events": [dict(event_id=n, area="A", device_id="T", file_name=f"HST0021.{end}", kind=kind, ts=at)
                        for n, (end, kind, at) in enumerate((("TXT", "sent", ts(3)), ("LCU", "appeared", ts(3, 0, 0, 9)),
                                                             ("LCU", "vanished", ts(3, 0, 1))))],
    }
    root = str(tmp_path_factory.mktemp("exchange"))
    for name in NAMES:
        schema = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").schema
        full = [tuple(row.get(column) for column in schema.names) for row in rows.get(name, [])]
        spark.createDataFrame(full, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_master_files_hold_exactly_the_missing_rows(spark, made_up):
    got = {(r.device_id, r.file_name, r.line_no): r.line for r in files.export_master_files(spark, made_up).collect()}
    cells = [""] * 85
    cells[0], cells[1], cells[3], cells[63], cells[64], cells[65], cells[84] = (
        "SFM001", "2", "000001", "1", "0", "5", "ham＞cold")
    assert got == {("T", "HST0021.TXT", 1): "CS,000001,ham,5,1,,,cold,",
                   ("T", "HST0021.TXT", 2): "CS,000003,,,,,,,",
                   ("B", "DEV_SFM001.csv", 1): ",".join(cells)}


def test_delete_files_cover_rows_that_a_send_would_reject(spark, made_up):
    got = [r.line.split(",") for r in files.export_delete_files(spark, made_up).orderBy("line_no").collect()]
    assert [(len(c), c[1], c[3], c[84]) for c in got] == [(85, "3", "000002", "a b"), (85, "3", "000003", "")]


def test_each_exported_row_gets_one_ledger_row_with_its_own_verdict(spark, made_up, scratch_dir):
    at = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    commands, ledger = publish.publish_settled_commands(spark, made_up, scratch_dir, at)
    rows = ledger.collect()
    assert {(r.device_id, r.file_code, r.instruction_id, r.product_code, r.state) for r in rows} == {
        ("B", "SFD001", 1, None, "OK"), ("B", "SFD001", 2, None, "NO"),
        ("T", "SFM001", None, "000001", "OK"), ("T", "SFM001", None, "000003", "OK")}
    assert len(rows) == 4 == len({r.delivery_id for r in rows}) and min(r.delivery_id for r in rows) > 8
    assert {r.command_id: r.status for r in commands.collect()} == {1: 2, 2: 3, 3: 2, 4: 1, 5: 1}
    _, again = publish.publish_settled_commands(spark, made_up, scratch_dir, at)
    assert again.count() == 4


def test_files_have_as_many_lines_as_the_reports_count(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    manifest = publish.write_export_files(spark, root, scratch_dir).collect()
    written = {(r.group, r.file_key): r.lines for r in manifest}
    expected = {("instructions", f"{r.area}/{r.device_id}/{r.command_id}/{r.file_name}"): r.exported
                for r in exports.send_sorting_instructions(spark, root).collect() if r.exported}
    for send in (exports.send_product_master, exports.send_store_master):
        expected |= {("masters", f"{r.area}/{r.device_id}/{r.file_name}"): r.exported
                     for r in send(spark, root).collect() if r.exported}
    cleared = exports.clear_device_data(spark, root).filter(F.col("file_name").startswith("DEV_SFM00"))
    expected |= {("deletes", f"{r.area}/{r.device_id}/{r.file_name}"): r.rows for r in cleared.collect()}
    assert {k: n for k, n in written.items() if k[0] != "references"} == expected
    for r in manifest:
        with open(r.path, "rb") as stream:
            content = stream.read()
        assert content.startswith(b"\xef\xbb\xbf\n") == (r.dialect == "csv")
        assert content.count(b"\n") == r.lines + (r.dialect == "csv")
