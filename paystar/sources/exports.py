"""Reading yearly payment exports.

Two inputs are supported:

* export rows already stored as tables of text columns (one table per header
  layout), read with :func:`read_table`;
* raw physical lines of export files (``file_name, line_number, line_bytes``), stored
  as a table or read from CSV files with :func:`read_export_lines`, and parsed with
  :func:`parse_export_lines`.  :func:`damaged_records` lists those that can't be trusted.

Header layouts drift between program years, so every file keeps its own column
names; :func:`union_source_years` aligns them by name afterwards.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paystar import config as C
from paystar.operators.keys import ensure_checkpoint_dir


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(path)


def select_program_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Rows of the given program years (the text column ``Program_Year``)."""
    return df.filter(F.col(C.PROGRAM_YEAR).isin([str(y) for y in years]))


# --------------------------------------------------------- raw export lines

# A quote opens a field only where the field starts; elsewhere it is plain text.
# The possessive loops take time and stack in proportion to no field's length.
_QUOTED_FIELD = r'(?:^|(?<=,))"(?:[^"]++|"")*+"'
_REST_OF_QUOTED = r'^(?:[^"]++|"")*+"'


def _leaves_open(text: Column) -> Column:
    """Whether a line that starts outside quotes ends inside a quoted field."""
    return F.regexp_replace(text, _QUOTED_FIELD, "q").rlike('(?:^|,)"')


def _line_effect(text: Column) -> dict[str, Column]:
    """What a line does to the quote state: ``_set`` it (true: inside) or, where that is null, ``_flip`` it or not."""
    from_outside = _leaves_open(text)
    from_inside = F.when(text.rlike(_REST_OF_QUOTED), _leaves_open(F.regexp_replace(text, _REST_OF_QUOTED, "q"))) \
        .otherwise(F.lit(True))
    return {"_set": F.when(from_outside == from_inside, from_outside), "_flip": (from_outside & ~from_inside).cast("int")}


def _running_state(rows: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Add ``_flips`` and ``_last``: the quote state before a row is their sum modulo 2.

    ``_last`` is null where no earlier row of the group sets the state; the
    state before the group then takes its place."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_flips", F.coalesce(F.sum("_flip").over(earlier), F.lit(0)))
            .withColumn("_anchor", F.when(F.col("_set").isNotNull(), (F.col("_set").cast("int") + F.col("_flips")) % 2))
            .withColumn("_last", F.last("_anchor", ignorenulls=True).over(earlier)))


def _split_fields(record: Column) -> Column:
    """The fields of a record as an array of text.

    A quoted field's doubled quotes stand for one quote each, and text after its
    closing quote belongs to it as it is.  A carriage return at the record's end
    is part of the line break."""
    line = F.concat(F.lit(","), F.regexp_replace(record, r"\r\z", ""))
    raw = F.regexp_extract_all(line, F.lit(r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'), F.lit(1))
    quoted = r'^"((?:[^"]++|"")*+)"?+'
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.concat(F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"')),
                                    F.regexp_replace(f, quoted, ""))).otherwise(f))


def _select_year_files(lines: DataFrame, years: Iterable[int]) -> DataFrame:
    years = list(years)
    cond = None
    for y in years:
        c = F.col("file_name").endswith(f"py{y}.csv")
        cond = c if cond is None else cond | c
    return lines.filter(cond).withColumn(
        "_year", F.regexp_extract("file_name", r"py([0-9]{4})\.csv$", 1).cast("int"))


def assemble_records(lines: DataFrame, block_lines: int = 65536) -> DataFrame:
    """Group the physical lines of CSV files into logical records.

    A line starts a record unless it is inside a quoted field.  Where a line ends,
    inside or outside, depends on where it starts, so each line is read from both
    states and the outcomes are chained along the file.  That is done in two
    levels so no file passes through one task: inside fixed blocks of
    ``block_lines`` lines, then over one row per block.  The record of a line is
    the latest record start at or before it, found the same way.

    Returns ``file_name, first_line, last_line, text`` with one row per record; the
    text of a record spanning lines keeps its line feeds.
    """
    t = (lines
         .withColumn("text", F.decode("line_bytes", "ISO-8859-1"))
         .withColumn("_block", F.floor(F.col("line_number") / block_lines))
         .withColumns(_line_effect(F.col("text"))))
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_number")
    along = Window.partitionBy("file_name").orderBy("_block")
    t = _running_state(t, ["file_name", "_block"], "line_number")
    blocks = t.groupBy("file_name", "_block").agg(
        F.sum("_flip").alias("_total"),
        F.max_by("_anchor", F.when(F.col("_anchor").isNotNull(), F.col("line_number"))).alias("_end"))
    blocks = _running_state(
        blocks.select("file_name", "_block", ((F.col("_end") + F.col("_total")) % 2 == 1).alias("_set"),
                      F.when(F.col("_end").isNull(), F.col("_total") % 2).otherwise(0).alias("_flip")),
        ["file_name"], "_block")
    before = (F.coalesce("_last", F.lit(0)) + F.col("_flips")) % 2
    t = t.join(blocks.select("file_name", "_block", before.alias("_before")), ["file_name", "_block"])
    t = t.withColumn("_starts", (F.coalesce("_last", "_before") + F.col("_flips")) % 2 == 0)
    start_line = F.when(F.col("_starts"), F.col("line_number"))
    t = t.withColumn("_start_local", F.max(start_line).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    last_start = t.groupBy("file_name", "_block").agg(F.max(start_line).alias("_block_last_start"))
    last_start = last_start.withColumn(
        "_start_before_block",
        F.max("_block_last_start").over(along.rowsBetween(Window.unboundedPreceding, -1)))
    t = t.join(last_start.select("file_name", "_block", "_start_before_block"), ["file_name", "_block"])
    t = t.withColumn("first_line", F.coalesce("_start_local", "_start_before_block"))
    return (t.groupBy("file_name", "first_line")
             .agg(F.max("line_number").alias("last_line"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_number", "text"))),
                                           lambda s: s["text"]), "\n").alias("text")))


def _data_records(lines: DataFrame, block_lines: int) -> DataFrame:
    """The records after each file's header; lines of white space only, outside quotes, hold none."""
    return assemble_records(lines, block_lines).filter((F.col("first_line") > 1) & F.col("text").rlike(r"\S"))


def damaged_records(lines: DataFrame, block_lines: int = 65536) -> DataFrame:
    """Records that end inside a quoted field, or whose number of fields is not their header's.

    One row each: where it stands, its ``problem``, its own and the expected number of
    fields, and its text as it came.  A quote that is never closed takes in all
    lines up to the end of its file, so payments may be lost in it."""
    headers = lines.filter(F.col("line_number") == 1).select(
        "file_name", F.size(_split_fields(F.decode("line_bytes", "ISO-8859-1"))).cast("long").alias("expected_fields"))
    found = (_data_records(lines, block_lines).withColumn("fields", F.size(_split_fields(F.col("text"))).cast("long"))
             .join(headers, "file_name"))
    problem = (F.when(_leaves_open(F.col("text")), "unclosed quote")
               .when(F.col("fields") > F.col("expected_fields"), "too many fields")
               .when(F.col("fields") < F.col("expected_fields"), "too few fields"))
    return found.withColumn("problem", problem).filter("problem is not null").select(
        "file_name", "first_line", "last_line", "problem", "fields", "expected_fields", F.col("text").alias("raw_text"))


def parse_export_lines(lines: DataFrame, years: Iterable[int] = (2021, 2022, 2023),
                       block_lines: int = 65536) -> DataFrame:
    """All parsed records of :func:`parse_export_layouts`, aligned by column name."""
    parts = parse_export_layouts(lines, years, block_lines)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


@dataclass(frozen=True)
class ExportRecords:
    """Records of export files: ``file_name, first_line, fields``, an array of text.

    ``layouts`` maps each header (a tuple of column names) to its files."""

    records: DataFrame
    layouts: dict[tuple[str, ...], list[str]]

    def frames(self) -> list[DataFrame]:
        """One frame per header layout: ``file_name, first_line`` and the header's columns, as nullable text.

        Records with more fields than their header are dropped."""
        parts = []
        for cols, files in self.layouts.items():
            rec = self.records.filter(F.col("file_name").isin(files) & (F.size("fields") <= len(cols)))
            parts.append(rec.select("file_name", "first_line",
                                    *[F.nullif(F.get("fields", F.lit(k)), F.lit("")).alias(c) for k, c in enumerate(cols)]))
        return parts

    def file_counts(self) -> DataFrame:
        """Per file: ``records``, and how many have more (``records_dropped``) or fewer fields than the header."""
        spark = self.records.sparkSession
        files = spark.createDataFrame([(f, len(cols)) for cols, names in self.layouts.items() for f in names],
                                      "file_name string, width int")
        counts = self.records.groupBy("file_name", F.size("fields").alias("fields")).count()
        return (files.join(counts, "file_name", "left").groupBy("file_name").agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("records"),
            F.coalesce(F.sum(F.when(F.col("fields") > F.col("width"), F.col("count"))), F.lit(0)).alias("records_dropped"),
            F.coalesce(F.sum(F.when(F.col("fields") < F.col("width"), F.col("count"))), F.lit(0)).alias("records_padded")))


def split_export_files(lines: DataFrame, years: Iterable[int] = (2021, 2022, 2023),
                       block_lines: int = 65536) -> ExportRecords:
    """Split raw lines of export files into records and group the files by header.

    ``lines`` has ``file_name, line_number, line_bytes``; each file is its lines
    in order, Latin-1.  Files are picked by the ``py<year>.csv`` suffix of their
    name; a requested year with no file raises.  Line 1 of each file is its
    header.  The headers (one small row per file) are collected to build each
    layout's schema, as a CSV reader does; the records stay distributed, and are
    stored once, as every later step reads them again."""
    years = list(years)
    picked = _select_year_files(lines, years)
    headers = (picked.filter(F.col("line_number") == 1)
               .select("file_name", "_year", F.decode("line_bytes", "ISO-8859-1").alias("h"))
               .collect())
    found = {r["_year"] for r in headers}
    missing = [y for y in years if y not in found]
    if missing:
        raise FileNotFoundError(f"no export file for program year(s) {missing}")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for r in headers:
        layouts.setdefault(tuple(_split_header(r["h"])), []).append(r["file_name"])

    records = (_data_records(picked.drop("_year"), block_lines)
               .select("file_name", "first_line", _split_fields(F.col("text")).alias("fields")))
    ensure_checkpoint_dir(lines.sparkSession)
    return ExportRecords(records.checkpoint(eager=True), layouts)


def parse_export_layouts(lines: DataFrame, years: Iterable[int] = (2021, 2022, 2023),
                         block_lines: int = 65536) -> list[DataFrame]:
    """Parse raw lines of export files into records of nullable text.

    Fields are taken by header name.  A record with more fields than its header
    is dropped; a short one is padded with nulls; an empty field is null.
    Returns one frame per header layout, each with ``file_name, first_line``
    plus that header's columns."""
    return split_export_files(lines, years, block_lines).frames()


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all CSV files below ``folder``: ``file_name`` (the path below it), ``line_number``, ``line_bytes``.

    Files are split over tasks.  A line's number is the offset where its split
    starts plus its place in the split: 1 for the first line and rising along
    the file, with gaps between splits."""
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
             .text(folder)
             .select(F.col("value").cast("binary").alias("line_bytes"), path.alias("_path"),
                     F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_order")))
    in_split = Window.partitionBy("_path", "_start").orderBy("_order")
    return lines.select(
        F.substring("_path", F.instr("_path", base) + F.lit(len(base)), F.length("_path")).alias("file_name"),
        (F.col("_start") + F.row_number().over(in_split)).alias("line_number"), "line_bytes")


def _split_header(line: str) -> list[str]:
    return next(csv.reader([line]))


# ------------------------------------------------------------ union by name

def to_current_names(df: DataFrame, aliases: Mapping[str, str] = C.LEGACY_HEADER_ALIASES) -> DataFrame:
    """Rename older header names to their current names."""
    present = {old: new for old, new in aliases.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def union_source_years(frames: Sequence[DataFrame],
                       aliases: Mapping[str, str] = C.LEGACY_HEADER_ALIASES) -> DataFrame:
    """Append export frames by column name: older names are renamed to current
    ones, repeats are kept and absent columns are null-filled."""
    out = None
    for f in frames:
        f = to_current_names(f, aliases)
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to union")
    return out
