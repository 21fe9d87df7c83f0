"""Loads of orders and customers as they are delivered; all rows are made up for the test."""

import datetime as dt
import os

import pytest

from tallyspark.plans import orders as O
from tallyspark.plans.fleet import ingest_quarter_folders
from tallyspark.sources.delimited import read_delivery, read_undeclared
from tests.test_sources import write_text

NIGHT = dt.datetime(2021, 3, 14, 2, 30, 0, 123456)  # an hour that clocks in New York skip
ORDERS = [(1, 9, "O", 1.5, dt.datetime(1999, 12, 31, 23, 59, 59), "HIGH"), (2, 9, None, 2.0, NIGHT, "LOW"), (3, None, "", None, None, None)]
SCHEMA = ", ".join(f"{c} {t}" for c, t in O.ORDER_TYPES.items())


@pytest.fixture(params=["UTC", "America/New_York"])
def any_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_order_history_keeps_times_and_fills_columns(spark, workdir, any_zone):
    rows = spark.createDataFrame(ORDERS, SCHEMA)
    rows.where("o_orderkey = 1").select("o_orderdate", "o_totalprice", "o_orderstatus", "o_custkey", "o_orderkey").write.orc(f"{workdir}/a")
    rows.where("o_orderkey > 1").write.orc(f"{workdir}/b")
    got = O.load_order_history(spark, "orc", [f"{workdir}/a", f"{workdir}/b"], {"mergeSchema": "true"})
    assert got.schema == rows.schema
    assert sorted(map(tuple, got.collect())) == [(*ORDERS[0][:5], None), *ORDERS[1:]]
    alone = O.load_order_history(spark, "orc", [f"{workdir}/a"])
    assert [tuple(r) for r in alone.collect()] == [(*ORDERS[0][:5], None)]


def test_tables_named_in_an_option(spark, workdir):
    for year in (1, 2):
        spark.createDataFrame([ORDERS[year]], SCHEMA).write.parquet(f"{workdir}/{year}")
    got = O.load_order_history(spark, "parquet", [f"{workdir}/1", f"{workdir}/2"], table_option="path")
    assert {r.o_orderkey for r in got.collect()} == {2, 3}


def test_order_documents_of_two_senders(spark, workdir, any_zone):
    write_text(f"{workdir}/eu/a.json", '{"o_orderkey":2,"o_orderdate":"03/04/1998 17:05:09.000001","order_day":"03.04.1998"}\n{"o_orderkey":4}\n')
    write_text(f"{workdir}/us/a.json", '{"o_orderkey":1,"o_orderdate":"04/03/1998 05:05:09.000001 PM","order_day":"04-03-1998"}\n')
    senders = {
        f"{workdir}/eu": ("dd.MM.yyyy", "dd/MM/yyyy HH:mm:ss.SSSSSS"), f"{workdir}/us": ("MM-dd-yyyy", "MM/dd/yyyy hh:mm:ss.SSSSSS a"),
    }
    got = {r.o_orderkey: (r.o_orderdate, r.order_day) for r in O.load_order_documents(spark, senders).collect()}
    both = (dt.datetime(1998, 4, 3, 17, 5, 9, 1), dt.date(1998, 4, 3))
    assert got == {1: both, 2: both, 4: (None, None)}
    wrong = {f"{workdir}/eu": ("MM-dd-yyyy", "dd/MM/yyyy HH:mm:ss.SSSSSS")}
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|parse"):
        O.load_order_documents(spark, wrong).collect()


def test_types_come_from_every_value_of_every_file(spark, workdir):
    write_text(f"{workdir}/in/a.csv", 'id,amount,code,note,big,none\n1,2,007,"a ""b"", c",9007199254740993,\n-2,3.5,8,"",1.5,\n')
    write_text(f"{workdir}/in/b.csv", 'note,id,amount,code,late\n"two\r\nlines",+3,1e3,N/A,5\n,,,,\n pad ,4,.5,12,\n')
    got = read_undeclared(spark, f"{workdir}/in")
    assert dict(got.dtypes) == {
        "id": "bigint", "amount": "double", "code": "string", "note": "string", "big": "string", "none": "string", "late": "bigint",
    }
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, 2.0, "007", 'a "b", c', "9007199254740993", None, None), (-2, 3.5, "8", "", "1.5", None, None),
        (3, 1000.0, "N/A", "two\r\nlines", None, None, 5), (None,) * 7, (4, 0.5, "12", " pad ", None, None, None),
    ], key=str)


def test_fields_beyond_the_header_are_not_lost(spark, workdir):
    write_text(f"{workdir}/in/a.csv", "id,name\n1,a\n2,b,more\n")
    assert [tuple(r) for r in read_undeclared(spark, f"{workdir}/in").orderBy("id").collect()] == [(1, "a", None), (2, "b", "more")]


def test_drive_rows_beyond_their_header_are_quarantined(spark, workdir):
    from tallyspark.plans.fleet import REQUIRED_DRIVE_COLUMNS, ingest_quarter_folders

    head = ",".join(REQUIRED_DRIVE_COLUMNS)
    good = ",".join("2022-07-01" if c == "date" else "1" for c in REQUIRED_DRIVE_COLUMNS)
    write_text(f"{workdir}/q3/a b.csv", f"\n{head}\n{good}\n{good},more\n")
    write_text(f"{workdir}/q3/empty.csv", "")
    assert ingest_quarter_folders(spark, [f"{workdir}/q3"], f"{workdir}/days").count() == 1
    rejected = spark.read.parquet(f"{workdir}/days_quarantine")
    assert [tuple(r) for r in rejected.collect()] == [(*good.split(","), "more")]


def test_only_files_with_longer_rows_are_searched_for_surplus(spark, workdir):
    write_text(f"{workdir}/in/a.csv", 'id,name\n1,a\n\n2\n3,\n')
    write_text(f"{workdir}/in/b.csv", 'id,name\n4,"d,d"\n')
    write_text(f"{workdir}/in/c.csv", "name,id\ne,5,more\nf,6\n")
    rows = read_delivery(spark, f"{workdir}/in")
    assert sorted(map(tuple, rows.collect())) == [
        ("1", "a", None), ("2", None, None), ("3", None, None), ("4", "d,d", None), ("5", "e", "more"), ("6", "f", None),
    ]
    assert [os.path.basename(f) for f in sorted(rows.where("surplus is not null").inputFiles())] == ["b.csv", "c.csv"]


def test_a_quarter_without_longer_rows_has_an_empty_quarantine(spark, workdir):
    write_text(f"{workdir}/q3/a.csv", "date,serial_number,model,capacity_bytes,failure\n2022-07-01,s1,M,,0\n2022-07-01,s1,M,,0\n2022-07-02,,M,5,1\n")
    days = ingest_quarter_folders(spark, [f"{workdir}/q3"], f"{workdir}/days")
    first, second = dt.date(2022, 7, 1), dt.date(2022, 7, 2)
    assert sorted(map(tuple, days.collect()), key=str) == [(first, "s1", "M", None, 0), (first, "s1", "M", None, 0), (second, None, "M", 5, 1)]
    rejected = spark.read.parquet(f"{workdir}/days_quarantine")
    assert rejected.columns == ["date", "serial_number", "model", "capacity_bytes", "failure", "surplus"] and rejected.count() == 0
