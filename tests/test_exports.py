"""Parsing raw export lines and CSV files.

The line parser is checked against a brute-force parse of each whole file with
Python's csv module.  The CSV rows written here are made up for the tests."""

from __future__ import annotations

import csv
import os
import shutil
from collections import Counter

import pytest

from paystar.sources import exports


def brute_force_records(lines_rows, years=(2021, 2022, 2023)):
    files = {}
    for r in lines_rows:
        files.setdefault(r["file_name"], []).append((r["line_number"], bytes(r["line_bytes"])))
    out = []
    for name, lines in files.items():
        if not any(name.endswith(f"py{y}.csv") for y in years):
            continue
        text = [b.decode("latin-1") for _, b in sorted(lines)]
        reader = csv.reader(iter([t + "\n" for t in text]))
        header = next(reader)
        last = reader.line_num
        for rec in reader:
            start, last = last + 1, reader.line_num
            if not rec or len(rec) > len(header):
                continue
            rec = rec + [None] * (len(header) - len(rec))
            out.append((name, start, *[v if v != "" else None for v in rec]))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_export_lines_match_brute_force(spark, data_root, sample):
    lines = spark.read.parquet(os.path.join(data_root, sample, "payment_export_lines.parquet"))
    parsed = exports.parse_export_lines(lines, (2021, 2022, 2023), block_lines=50)
    want = brute_force_records(lines.collect())
    got = [tuple(r) for r in parsed.collect()]
    assert Counter(got) == Counter(want)


def test_missing_year_raises(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "payment_export_lines.parquet"))
    with pytest.raises(FileNotFoundError):
        exports.parse_export_lines(lines, (2021, 2019))


def test_union_by_name_renames_older_headers(spark):
    current = spark.createDataFrame([("1", "Ann", "Hand")],
                                    "Record_ID string, Covered_Recipient_First_Name string, "
                                    "Covered_Recipient_Specialty_1 string")
    older = spark.createDataFrame([("Spine", "2", "Bo", "99")],
                                  "Physician_Specialty string, Record_ID string, Physician_First_Name string, "
                                  "Physician_NPI string")
    out = {r.Record_ID: r for r in exports.union_source_years([current, older]).collect()}
    assert (out["2"].Covered_Recipient_First_Name, out["2"].Covered_Recipient_Specialty_1) == ("Bo", "Spine")
    assert out["1"].Physician_NPI is None and out["2"].Physician_NPI == "99"


def test_ingest_from_export_files_matches_reference_sql(spark, data_root):
    """Records parsed by brute force, cleaned by the ingest's reference SQL, equal
    the Spark ingest that starts from raw lines."""
    import duckdb
    import pandas as pd

    from oracle_compare import normalise
    from paystar import jobs
    from paystar.plans.oracle import load_sql

    folder = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(folder, "payment_export_lines.parquet"))
    rows = lines.collect()
    header = next(csv.reader([bytes(r["line_bytes"]).decode("latin-1") for r in rows if r["line_number"] == 1]))
    records = pd.DataFrame([r[2:] for r in brute_force_records(rows)], columns=header, dtype="object")
    con = duckdb.connect()
    con.register("general_payments", records)
    want = con.sql(load_sql("ingest_payments")).fetchall()
    got = jobs.ingest_export_files(spark, folder).collect()
    assert normalise(got) == normalise(want)


def test_ingest_from_csv_files_round_trip(spark, data_root, scratch_dir):
    """Exports written as one Latin-1 CSV file per year and ingested from the
    files give the same staging rows as ingesting the table."""
    from paystar.plans import ingest

    general = spark.read.parquet(os.path.join(data_root, "sf0.001", "general_payments.parquet"))
    folder = os.path.join(scratch_dir, "exports")
    for year in (2021, 2022, 2023):
        part = os.path.join(scratch_dir, f"part{year}")
        (general.filter(general.Program_Year == str(year)).coalesce(1).write
         .option("header", True).option("encoding", "ISO-8859-1").option("escape", '"')
         .option("emptyValue", "").csv(part))
        written = [f for f in os.listdir(part) if f.endswith(".csv")][0]
        os.makedirs(folder, exist_ok=True)
        shutil.copyfile(os.path.join(part, written), os.path.join(folder, f"payments_py{year}.csv"))
    frames = exports.parse_export_layouts(exports.read_export_lines(spark, folder), (2021, 2022, 2023))
    from_files = ingest.staging_rows(frames)
    from_table = ingest.staging_rows(ingest.year_frames(general, (2021, 2022, 2023)))
    assert Counter(tuple(r) for r in from_files.collect()) == Counter(tuple(r) for r in from_table.collect())


def test_files_with_different_headers_are_aligned_by_name(spark):
    # Two made-up export files whose headers list the same columns in another order.
    rows = [("a/x_py2022.csv", 1, b"Record_ID,City"), ("a/x_py2022.csv", 2, b"1,Austin"),
            ("a/y_py2023.csv", 1, b"City,Record_ID,Extra"), ("a/y_py2023.csv", 2, b"Dallas,2,"),
            ("a/y_py2023.csv", 3, b"\"Fort"), ("a/y_py2023.csv", 4, b"Worth\",3,z")]
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, line_bytes binary")
    got = {r.Record_ID: r for r in exports.parse_export_lines(lines, (2022, 2023)).collect()}
    assert (got["1"].City, got["1"].Extra) == ("Austin", None)
    assert (got["2"].City, got["2"].Extra) == ("Dallas", None)
    assert (got["3"].City, got["3"].Extra, got["3"].first_line) == ("Fort\nWorth", "z", 3)


def test_stray_and_long_quotes_parse_as_the_csv_module_does(spark):
    """Made-up lines: quotes inside unquoted fields, a very long field, fields with line feeds."""
    import csv
    import io
    fields = [["1", '5" screw', "a"], ["2", 'x"y"z', "b"], ["3", "w" * 100_000, "c"], ["4", 'two\nlines, "quoted"', "d"],
              ["5", "three\n\nlines", "e"], ["6", '"', "f"], ["7", "", "g"]]
    text = "id,note,tag\n"
    for k, row in enumerate(fields):
        plain = k < 2  # written without quotes, as careless exports do
        text += ",".join(f if plain or not set(f) & set('",\n') else '"' + f.replace('"', '""') + '"' for f in row) + "\n"
    assert list(csv.reader(io.StringIO(text)))[1:] == fields
    lines = [("x/py2021.csv", n, bytearray(line.encode("latin-1"))) for n, line in enumerate(text[:-1].split("\n"), 1)]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, line_bytes binary")
    for block in (65536, 2, 1):
        got = exports.parse_export_lines(df, (2021,), block_lines=block).orderBy("id").collect()
        assert [[r.id, r.note or "", r.tag] for r in got] == fields


def test_lines_of_a_file_read_in_splits_keep_their_order(spark, scratch_dir):
    # A made-up export in a folder whose name needs escaping in a URL.
    folder = os.path.join(scratch_dir, "ex ports+1")
    os.makedirs(os.path.join(folder, "2021"))
    text = [b"id,note", *(b'%d,"caf\xe9\n%d"' % (k, k) for k in range(2000)), b"9999,a,b", b"8888"]
    with open(os.path.join(folder, "2021", "x_py2021.csv"), "wb") as fh:
        fh.write(b"\n".join(text) + b"\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = exports.read_export_lines(spark, folder)
        # Numbers have gaps between splits, so the file was read in several.
        assert lines.selectExpr("max(line_number) > count(*)").first()[0]
        found = exports.split_export_files(lines, (2021,))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [tuple(r) for r in found.file_counts().collect()] == [("2021/x_py2021.csv", 2002, 1, 1)]
    rows = found.frames()[0].orderBy("first_line").collect()
    assert [(r.id, r.note) for r in rows] == [(str(k), f"caf\xe9\n{k}") for k in range(2000)] + [("8888", None)]


def test_text_after_a_closing_quote_is_kept(spark):
    """Made-up careless quoting, read as Python's csv module reads it."""
    raw = ['1,"abc"def,x', '2,"a""b"c,x', '3,"abc" ,x', '4, "abc",x', '5,"a,b"c"d,x', '6,"",x', '7,""z,x', '8,"a\\",x',
           '9,"abc"d""e,x', '10,"a"b', '11,"a"b,"c"d', '12,"x\\"y",z', '13,"""a""",z', '14,"a"",b",z', '15,#, x ']
    lines = [("x/py2021.csv", n, bytearray(line.encode("latin-1"))) for n, line in enumerate(["id,note,tag", *raw], 1)]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, line_bytes binary")
    got = [[r.id, r.note, r.tag] for r in exports.parse_export_lines(df, (2021,)).orderBy("first_line").collect()]
    assert got == [[v or None for v in (row + [None])[:3]] for row in csv.reader(raw)]
