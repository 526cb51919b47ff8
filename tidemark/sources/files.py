"""File formats: text tables, CSV dialects, JSON lines, Parquet, inline
tables and delimited line streams.

Schemas are declared wherever the caller knows them; inference is offered
for batch exploration only, since it costs an extra pass and can change
from file to file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import materialize

CORRUPT = "_corrupt_record"


def _dialect(sep: str, quote: str, null_value: str, comment: str) -> dict:
    """Options shared by both directions of a CSV dialect: a quote inside a
    field is doubled, and fields keep their spaces, line breaks and
    microseconds."""
    return {
        "sep": sep,
        "quote": quote,
        "escape": quote,
        "nullValue": null_value,
        "emptyValue": "",
        "comment": comment,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


def csv_dialect_write(
    df: DataFrame, path: str, quote: str = "|", null_value: str = "\\N", comment: str = "#", sep: str = ",", file_rows: int = 500_000
) -> None:
    """Write ``df`` as delimited text that ``csv_dialect_scan`` reads back
    unchanged; only text equal to ``null_value`` comes back as null.  Fields
    may hold line breaks, so a file is read by one task; ``file_rows`` bounds
    its length."""
    df.write.options(**_dialect(sep, quote, null_value, comment), quoteAll=True, maxRecordsPerFile=file_rows).csv(path)


def csv_dialect_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    quote: str = "|",
    null_value: str = "\\N",
    comment: str = "#",
    sep: str = ",",
) -> tuple[DataFrame, DataFrame]:
    """CSV with a custom quote, null marker and comment lines; rows that do
    not parse are returned separately (with their raw text) instead of
    failing the job.  Returns ``(good, bad)``."""
    sch = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = _dialect(sep, quote, null_value, comment) | {
        "multiLine": True, "mode": "PERMISSIVE", "columnPruning": False, "columnNameOfCorruptRecord": CORRUPT
    }
    df = materialize(spark.read.schema(sch.add(CORRUPT, "string")).options(**options).csv(path))
    good = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, bad


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> tuple[DataFrame, DataFrame]:
    """JSON lines, flat or nested; missing fields are null and malformed
    lines are returned separately.  Returns ``(good, bad)``."""
    r = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema is not None:
        sch = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        r = r.schema(sch.add(CORRUPT, "string"))
    df = r.json(path).cache()
    if CORRUPT not in df.columns:
        return df, df.limit(0).select(F.lit(None).cast("string").alias(CORRUPT))
    return df.where(F.col(CORRUPT).isNull()).drop(CORRUPT), df.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)


def parquet_io(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def number_range(spark: SparkSession, start: int, end: int, step: int = 1) -> DataFrame:
    """Numbers ``start <= id < end`` by ``step``, generated on the executors."""
    return spark.range(start, end, step)


def line_stream(lines: DataFrame, schema: str, sep: str = ",") -> DataFrame:
    """Delimited text lines (column ``value``, batch or stream) to typed,
    trimmed columns; fields that do not convert become null."""
    sch = StructType.fromDDL(schema)
    fields = F.split(F.col("value"), sep, -1)
    return lines.select(
        *[F.trim(F.try_element_at(fields, F.lit(i + 1))).try_cast(f.dataType).alias(f.name) for i, f in enumerate(sch.fields)]
    )


def preview(df: DataFrame, n: int = 20, order: Sequence[str] = ()) -> tuple[int, list]:
    """Row count and the first ``n`` rows in ``order`` (a bounded report)."""
    head = (df.orderBy(*order) if order else df).limit(n).collect()
    return df.count(), head


def register_views(spark: SparkSession, views: dict[str, DataFrame | str]) -> list:
    """Register DataFrames or SQL text as temporary views, in order (a view
    may use earlier ones); returns the catalog's table list."""
    for name, body in views.items():
        df = spark.sql(body) if isinstance(body, str) else body
        df.createOrReplaceTempView(name)
    return spark.catalog.listTables()


def write_split(df: DataFrame, path: str, column: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write each value of ``column`` (a route, an outcome, a bucket) to its
    own folder ``column=value``, in one pass over ``df``."""
    df.write.mode(mode).format(fmt).partitionBy(column).save(path)


#: How a text field writes the characters that would end it, and the backslash itself.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
BACKSLASH, NULL = "\\s", "\\N"


def write_text_table(df: DataFrame, path: str) -> None:
    """Rows as tab-separated text lines that ``read_text_table`` reads back
    unchanged."""

    def field(name: str) -> Column:
        text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit(BACKSLASH))
        for character, escape in ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
        return F.coalesce(text, F.lit(NULL))

    df.select(F.concat_ws("\t", *map(field, df.columns)).alias("value")).write.option("lineSep", "\n").text(path)


def read_text_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a text table, with spaces, tabs and nulls as written."""

    def field(text: Column) -> Column:
        for character, escape in ESCAPES.items():
            text = F.replace(text, F.lit(escape), F.lit(character))
        return F.replace(text, F.lit(BACKSLASH), F.lit("\\"))

    fields = F.split("value", "\t", -1)
    raw = lambda i: F.nullif(F.get(fields, F.lit(i)), F.lit(NULL))
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*(field(raw(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(StructType.fromDDL(schema))))
