"""Typed CSV loading: header case and byte-order mark, CRLF, quoting, nulls and malformed fields."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from churnscope.sources import csv as csvsrc


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "payments.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        fh.write(text)
    return path


def test_reads_declared_types(spark):
    # Made-up payment rows: mixed-case header, a quoted method with a comma, an empty (null) method.
    path = _write("Payment_ID,SUBSCRIPTION_id,Customer_Id,Payment_Date,Payment_Method,Amount\r\n"
                  "PAY000000001,S000000001,C0000001,2024-01-05,\"Card, debit\",010.50\r\n"
                  "PAY000000002,S000000002,C0000002,2024-02-29,,0.00\r\n")
    rows = csvsrc.read_raw_csv(spark, path, "payments").collect()
    assert rows[0]["payment_id"] == "PAY000000001"
    assert rows[0]["payment_method"] == "Card, debit"
    assert rows[0]["amount"] == Decimal("10.50")
    assert rows[1]["payment_date"] == dt.date(2024, 2, 29)
    assert rows[1]["payment_method"] is None


@pytest.mark.parametrize("bad", ["2024-13-01,Cash,1.00", "2024-01-05,Cash,1.005", "2024-01-05,Cash,abc"])
def test_malformed_field_fails_the_read(spark, bad):
    path = _write("payment_id,subscription_id,customer_id,payment_date,payment_method,amount\r\n"
                  f"PAY1,S1,C1,{bad}\r\n")
    with pytest.raises(Exception):
        csvsrc.read_raw_csv(spark, path, "payments").collect()


def test_round_trip_text_keeps_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "customers.csv")
    # A made-up customer whose address spans lines with LF and CRLF and holds a quote.
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        fh.write('customer_id,registration_date,date_of_birth,name,email,address\r\n'
                 'C1,2024-01-01,,  Ann  Test ,a@example.test,"1 ""Quoted"" Road\nTown\r\nAB1 2CD"\r\n')
    text = csvsrc.row_texts(csvsrc.read_raw_csv(spark, path, "customers"), "customers").first()["row_text"]
    assert text == "\u001f".join(["C1", "2024-01-01", "", "  Ann  Test ", "a@example.test",
                                  '1 "Quoted" Road\nTown\r\nAB1 2CD'])


def test_times_that_a_clock_change_skips_stay_as_written(spark, tmp_path):
    # A made-up request opened at a wall-clock time that London skipped.
    (tmp_path / "requests.csv").write_bytes(
        b"request_id,customer_id,open_time,closed_time,request_type,csr_id\r\n"
        b"R1,C1,2024-03-31 01:30:00.000000,,General Inquiry,\r\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = csvsrc.read_raw_csv(spark, str(tmp_path / "requests.csv"), "support_requests")
        assert rows.selectExpr("cast(open_time as string) as t").first()["t"] == "2024-03-31 01:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lines_may_end_with_lf(spark, tmp_path):
    # Made-up customers; the first address spans lines.
    (tmp_path / "customers.csv").write_bytes(
        b'customer_id,registration_date,date_of_birth,name,email,address\n'
        b'C1,2024-01-01,,Ann,a@example.test,"1 Road\r\nTown"\nC2,2024-01-02,,Bo,,2 Road\n')
    rows = csvsrc.read_raw_csv(spark, str(tmp_path / "customers.csv"), "customers").orderBy("customer_id").collect()
    assert [(r["customer_id"], r["address"]) for r in rows] == [("C1", "1 Road\r\nTown"), ("C2", "2 Road")]


def test_a_failed_import_leaves_earlier_tables_whole(spark, tmp_path):
    # Made-up exports: each table has one row, later one with a date that does not exist.
    from churnscope.schemas import SCHEMAS
    from churnscope.sources.csv import EXPORT_FILES, import_exports
    from churnscope.sources.tables import read_table

    values = {"string": "x", "date": "2024-02-29", "int": "28", "decimal(10,2)": "1.50", "timestamp_ntz": "2024-03-31 01:30:00.000000"}

    def export(folder, **changed):
        folder.mkdir()
        for file, table in EXPORT_FILES.items():
            fields = SCHEMAS[table].fields
            row = [changed.get(f.name, values[f.dataType.simpleString()]) for f in fields]
            (folder / file).write_bytes((",".join(f.name.upper() for f in fields) + "\n" + ",".join(row) + "\n").encode())
        return str(folder)

    out = str(tmp_path / "tables")
    loaded = import_exports(spark, export(tmp_path / "first"), out).collect()
    assert {(r["row_count"], r["null_values"]) for r in loaded} == {(1, 0)}
    with pytest.raises(Exception, match="malformed|MALFORMED"):
        import_exports(spark, export(tmp_path / "second", date_of_birth="2023-02-29", name="new"), out)
    assert read_table(spark, out, "customers").first()["name"] == "x"
    import_exports(spark, export(tmp_path / "third", name="new"), out)
    assert read_table(spark, out, "customers").first()["name"] == "new"
