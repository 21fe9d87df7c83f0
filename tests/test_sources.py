"""Readers and writers: custom quoting, byte-order marks, shards with differing columns."""

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.plans.broadcast import ingest_broadcast_logs, ingest_call_signs
from tallyspark.plans.fleet import ingest_quarter_folders
from tallyspark.plans.weather import ingest_yearly_folders
from tallyspark.sources.delimited import read_delivery, write_single_file
from tallyspark.sources.documents import save_schema, saved_schema
from tallyspark.sources.show_documents import SHOW_SCHEMA


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_call_signs_with_bom_and_dollar_quotes(spark, workdir):
    # Invented owner names with commas, quotes, accents and a trailing space.
    text = ("﻿LogIdentifierID,UndertakingNO,Undertaking_Name\n"
            "CAAA,1,$Société \"Radio\", Inc.$\n"
            "CBBB,2,PLAIN NAME \n"
            "CCCC,3,$a,b$\n")
    write_text(f"{workdir}/signs/file.csv", text)
    got = [tuple(r) for r in ingest_call_signs(spark, f"{workdir}/signs").orderBy("LogIdentifierID").collect()]
    assert got == [("CAAA", 1, 'Société "Radio", Inc.'), ("CBBB", 2, "PLAIN NAME "), ("CCCC", 3, "a,b")]


def test_call_signs_missing_column_fails(spark, workdir):
    write_text(f"{workdir}/bad/file.csv", "﻿LogIdentifierID,Undertaking_Name\nCAAA,x\n")
    with pytest.raises(ValueError, match="UndertakingNO"):
        ingest_call_signs(spark, f"{workdir}/bad")


def test_broadcast_delivery_quarantines_bad_rows(spark, workdir):
    # Invented delivery rows, some malformed on purpose.
    header = "BroadcastLogID|LogServiceID|LogDate|SequenceNO|AudienceTargetAgeID|CategoryID|ClosedCaptionID|CountryOfOriginID|ProgramClassID|Duration|StartTime|EndTime|LogEntryDate|ProductionNO|ProgramTitle"
    rows = [
        "1|10|2022-07-01|1|||||301|00:01:00.0000000|06:00:00|06:01:00|2022-07-02|P1|Title",
        "2|10|2022-07-01|2|||||301| 00:01:00|06:00:00|06:01:00|2022-07-02|P1|Leading space",
        "x3|10|2022-07-01|3|||||301|00:01:00|06:00:00|06:01:00|2022-07-02|P1|Bad id",
        "4|10|01/07/2022|4|||||301|00:01:00|06:00:00|06:01:00|2022-07-02|P1|Bad date",
        "5||2022-07-02|5|||||301|24:00:00|06:00:00|06:01:00|2022-07-02|P1|No service",
        "6|11|2022-07-02|6|||||301|24:00:00|06:00:00|06:01:00||P2|",
    ]
    write_text(f"{workdir}/delivery/part.csv", "\n".join([header, *rows]) + "\n")
    out = ingest_broadcast_logs(spark, f"{workdir}/delivery", f"{workdir}/logs", f"{workdir}/quarantine")
    got = {r["BroadcastLogID"]: (r["duration_seconds"], r["LogDate"], r["ProgramTitle"]) for r in out.collect()}
    assert set(got) == {1, 6} and got[6][0] == 86400 and got[6][2] is None
    reasons = {r["BroadcastLogID"]: r["reason"] for r in spark.read.parquet(f"{workdir}/quarantine").collect()}
    assert reasons == {"2": "Duration not HH:MM:SS", "x3": "BroadcastLogID not a number",
                       "4": "LogDate not a yyyy-MM-dd date", "5": "LogServiceID missing"}
    assert any(name.startswith("LogDate=") for name in os.listdir(f"{workdir}/logs"))


def test_quarter_folders_keep_shared_columns(spark, workdir):
    write_text(f"{workdir}/q3/a.csv", "date,serial_number,model,capacity_bytes,failure,smart_5_raw\n2022-07-01,s1,M,10,0,1\n")
    write_text(f"{workdir}/q4/a.csv", "date,serial_number,model,capacity_bytes,failure,smart_18_raw,smart_5_raw\n2022-10-01,s1,M,10,1,7,2\n")
    out = ingest_quarter_folders(spark, [f"{workdir}/q3", f"{workdir}/q4"], f"{workdir}/table")
    assert out.columns == ["date", "serial_number", "model", "capacity_bytes", "failure", "smart_5_raw"]
    assert dict(out.dtypes)["failure"] == "int" and dict(out.dtypes)["date"] == "date"
    assert out.count() == 2


def test_quarter_folder_without_required_column_fails(spark, workdir):
    write_text(f"{workdir}/q3/a.csv", "date,serial_number,model,failure\n2022-07-01,s1,M,0\n")
    with pytest.raises(ValueError, match=r"q3.*capacity_bytes"):
        ingest_quarter_folders(spark, [f"{workdir}/q3"], f"{workdir}/table")


def test_yearly_folders_with_extra_column(spark, workdir):
    cols = "stn string, wban string, year string, mo string, da string, temp double, count_temp long, dewp double, count_dewp long, max double, min double, prcp double"
    a = spark.createDataFrame([("1", "2", "2019", "01", "01", 9999.9, 1, 1.0, 1, 1.0, 1.0, 0.0),
                               ("1", "2", "2019", "01", "02", 5.0, 1, 1.0, 1, 1.0, 1.0, 0.0)], cols)
    b = spark.createDataFrame([("1", "2", "2020", "01", "01", 6.0, 1, 1.0, 1, 1.0, 1.0, 0.0)] * 2, cols).withColumn(
        "date", F.to_date(F.lit("2020-01-01")))
    a.write.parquet(f"{workdir}/y2019")
    b.write.parquet(f"{workdir}/y2020")
    out = ingest_yearly_folders(spark, [f"{workdir}/y2019", f"{workdir}/y2020"], f"{workdir}/readings")
    assert sorted((r["year"], r["temp"]) for r in out.collect()) == [("2019", 5.0), ("2020", 6.0)]
    assert "date" not in out.columns


def test_single_file_writer_orders_rows(spark, workdir):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n")).repartition(5)
    write_single_file(df, f"{workdir}/out", order=[F.col("n").desc()])
    files = [f for f in os.listdir(f"{workdir}/out") if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{workdir}/out/{files[0]}") as f:
        lines = f.read().split()
    assert lines[0] == "n" and [int(x) for x in lines[1:]] == list(range(999, -1, -1))


def test_schema_round_trip(spark, workdir):
    save_schema(spark, SHOW_SCHEMA, f"{workdir}/schema")
    assert saved_schema(spark, f"{workdir}/schema") == SHOW_SCHEMA


def test_connector_shards_and_multi_line_documents(spark, workdir):
    import json

    from tallyspark.sources.shards import load_connector_shards
    from tallyspark.sources.show_documents import check_documents, read_documents_strict

    # Invented documents, one indented document per file.
    for i in (1, 2):
        write_text(f"{workdir}/docs/show{i}.json", json.dumps({"id": i, "name": f"S{i}", "premiered": "2020-01-0%d" % i}, indent=2))
    docs = read_documents_strict(spark, f"{workdir}/docs", multi_line=True)
    check_documents(docs)
    assert sorted((r["id"], r["name"]) for r in docs.collect()) == [(1, "S1"), (2, "S2")]
    stacked = load_connector_shards(spark, "json", [f"{workdir}/docs/show1.json", f"{workdir}/docs/show2.json"],
                                    {"multiLine": "true"})
    assert sorted(r["id"] for r in stacked.collect()) == [1, 2]
    write_text(f"{workdir}/bad/show.json", json.dumps({"id": "three"}, indent=2))
    with pytest.raises(Exception):
        check_documents(read_documents_strict(spark, f"{workdir}/bad", multi_line=True))


def test_header_only_and_ragged_deliveries(spark, workdir):
    header = "BroadcastLogID|LogServiceID|LogDate|SequenceNO|AudienceTargetAgeID|CategoryID|ClosedCaptionID|CountryOfOriginID|ProgramClassID|Duration|StartTime|EndTime|LogEntryDate|ProductionNO|ProgramTitle"
    write_text(f"{workdir}/empty/part.csv", header + "\n")
    out = ingest_broadcast_logs(spark, f"{workdir}/empty", f"{workdir}/logs0", f"{workdir}/q0")
    assert out.count() == 0
    # Invented rows: one cut short after the date, one with an extra trailing field.
    write_text(f"{workdir}/ragged/part.csv", "\n".join([
        header,
        "1|10|2022-07-01",
        "2|10|2022-07-01|2|||||301|00:00:10|06:00:00|06:00:10|2022-07-02|P1|Title|extra",
    ]) + "\n")
    out = ingest_broadcast_logs(spark, f"{workdir}/ragged", f"{workdir}/logs1", f"{workdir}/q1")
    assert out.count() == 0
    reasons = {r["BroadcastLogID"]: r["reason"] for r in spark.read.parquet(f"{workdir}/q1").collect()}
    assert reasons == {"1": "Duration not HH:MM:SS", "2": "more fields than columns"}


def test_each_file_is_read_by_its_own_header(spark, workdir):
    spark.createDataFrame([("1", "x", "5")], "a string, b string, c string").write.mode("append").option("header", True).csv(f"{workdir}/in")
    spark.createDataFrame([("y", "2")], "b string, a string").write.mode("append").option("header", True).csv(f"{workdir}/in")
    spark.createDataFrame([("a,b",), ("3,z,more,and more",), ("4",)], "value string").coalesce(1).write.mode("append").text(f"{workdir}/in")
    rows = {r["a"]: (r["b"], r["c"], r["surplus"]) for r in read_delivery(spark, f"{workdir}/in").collect()}
    assert rows == {"1": ("x", "5", None), "2": ("y", None, None), "3": ("z", None, "3,z,more,and more"), "4": (None, None, None)}
