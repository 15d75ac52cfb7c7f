"""Sinks: CSV exports, the staging table, star tables and the gold table.

Every write is a full refresh (``mode('overwrite')``) of a folder the caller
names, so a rerun after a stop leaves the same contents as one clean run.
Tables are registered in the catalog as external tables over their folders,
which keeps them readable from a new session without relying on a metastore.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, replacing earlier output.

    Fields holding commas, quotes or line feeds are double-quoted with inner
    quotes doubled; empty strings are written as ``""`` so they read back as
    empty strings, distinct from nulls (written as nothing)."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", '""')
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .option("nullValue", None)
            .csv(path))


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: dates as yyyy-MM-dd, numbers in plain digits."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def replace_table(df: DataFrame, path: str, table: str | None = None,
                  partition_by: list[str] | None = None) -> int:
    """Replace the Parquet table at ``path`` with ``df`` and return the row
    count read back from storage.  When ``table`` (``namespace.name``) is given,
    the namespace is created if absent and the table registered over ``path``.
    A failed write raises; it never reports success."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if table:
        register_table(spark, table, path)
        return spark.table(table).count()
    return spark.read.parquet(path).count()


def register_table(spark: SparkSession, table: str, path: str, attempts: int = 3) -> None:
    """Register ``table`` (``namespace.name``) as an external Parquet table over
    ``path``, creating the namespace if absent.  An external entry pointing
    elsewhere is re-pointed (dropping an external entry removes no data); a
    managed table of that name is left alone and raises.  Another job
    registering the same name at the same moment makes a step fail; the
    registration is then retried."""
    for attempt in range(attempts):
        try:
            _register(spark, table, path)
            return
        except AnalysisException:
            if attempt == attempts - 1:
                raise


def _register(spark: SparkSession, table: str, path: str) -> None:
    if "." in table:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{table.split('.', 1)[0]}`")
    if spark.catalog.tableExists(table):
        info = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(table)}").collect()
        details = {r[0]: r[1] for r in info}
        if details.get("Type", "").upper() != "EXTERNAL":
            raise RuntimeError(f"{table} is a managed table; refusing to replace it")
        if details.get("Location", "").rstrip("/").replace("file:", "") != path.rstrip("/").replace("file:", ""):
            spark.sql(f"DROP TABLE {_quoted(table)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quoted(table)} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def _quoted(table: str) -> str:
    return ".".join(f"`{p}`" for p in table.split("."))


def staging_path(root: str) -> str:
    return _join(root, "raw", "raw_payments")


def star_path(root: str, table: str) -> str:
    return _join(root, "dw", table)


def gold_path(root: str) -> str:
    return _join(root, "gold", "company_payments")


def output_path(root: str, *parts: str) -> str:
    return _join(root, *parts)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table can be read at ``path``."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False
