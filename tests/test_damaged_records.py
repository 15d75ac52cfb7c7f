"""Damaged records of export files, on a made-up file and against a reading letter by letter."""

import os
from collections import defaultdict

import pytest

from paystar.sources import exports

HEADER = "id,name,note"


def lines_of(spark, files):
    rows = [(name, k, bytearray(line, "latin-1")) for name, text in files.items() for k, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line_bytes binary")


def damaged(spark, files, block_lines=65536):
    return sorted(tuple(r) for r in exports.damaged_records(lines_of(spark, files), block_lines).collect())


def test_faults_by_hand(spark):
    text = "\n".join([HEADER, "1,Ann,fine", '2,"two', 'lines",fine', "3,short", "4,a,b,c,d\r", "", " \t\r", '5,"x,y",plain "quotes"',
                      '6,René,"never closed', "7,Ann,lost", ""])
    unclosed = '6,René,"never closed\n7,Ann,lost\n'
    assert damaged(spark, {"a.csv": text, "b.csv": HEADER + "\n1,2,3"}) == [
        ("a.csv", 5, 5, "too few fields", 2, 3, "3,short"), ("a.csv", 6, 6, "too many fields", 5, 3, "4,a,b,c,d\r"),
        ("a.csv", 10, 12, "unclosed quote", 3, 3, unclosed)]


def test_blank_lines_are_no_records(spark):
    lines = lines_of(spark, {"py2021.csv": f"{HEADER}\r\n1,Ann,x\r\n\r\n  \r\n2,Bo,y\r"})
    assert [r.id for r in exports.parse_export_lines(lines, [2021]).orderBy("first_line").collect()] == ["1", "2"]


def letter_by_letter(rows):
    """(file, first line, last line, problem, fields, expected, text), reading one character after another."""
    files = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_number)):
        files[r.file_name].append(bytes(r.line_bytes).decode("latin-1"))
    found = []
    for name, lines in files.items():
        expected = start = None
        fields, state, held = 1, "start", []  # state: start of a field, inside quotes, after a quote, plain text
        for number, line in enumerate(lines, 1):
            if not held:
                fields, state, start = 1, "start", number
            held.append(line)
            for c in line:
                if state == "quoted":
                    state = "closing" if c == '"' else "quoted"
                elif state == "closing" and c == '"':
                    state = "quoted"
                elif c == ",":
                    fields, state = fields + 1, "start"
                else:
                    state = "quoted" if state == "start" and c == '"' else "plain"
            if state == "quoted" and number < len(lines):
                continue
            text, held = "\n".join(held), []
            if expected is None:
                expected = fields
            elif text.strip():
                problem = "unclosed quote" if state == "quoted" else "too many fields" if fields > expected else "too few fields"
                if state == "quoted" or fields != expected:
                    found.append((name, start, number, problem, fields, expected, text))
    return sorted(found)


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
def test_samples(spark, data_root, sample):
    lines = spark.read.parquet(os.path.join(data_root, sample, "payment_export_lines.parquet"))
    got = sorted(tuple(r) for r in exports.damaged_records(lines, block_lines=50).collect())
    assert got == letter_by_letter(lines.collect()) and got
