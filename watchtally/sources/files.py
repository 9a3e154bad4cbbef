"""Readers for the raw inputs: playback logs (text) and the title catalog (CSV)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, lit, regexp_count, regexp_replace

from watchtally.distributed.joins import lookup_join
from watchtally.functions.columns import with_columns_evaluated_once
from watchtally.functions.numbers import strict_long
from watchtally.schemas import RAW_CATALOG

# Read every field as a string and validate afterwards. Spark's DROPMALFORMED mode validates only the
# columns left after column pruning, so the same file would yield different rows in different jobs.
_CSV_FIELDS = ", ".join(f"{name} STRING" for name in RAW_CATALOG.names)
# A record with more fields than maxColumns fails the read instead of being truncated, so set a high limit.
_CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
    "maxColumns": "1000000",
}
_QUOTED_FIELD_PATTERN = r'(?s)(?<![^,])"(?:[^"\\]++|\\.)*+"'
_NOT_BLANK_PATTERN = r"[^\x00-\x20]"


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one raw ``value`` per line. Raises if the path does not exist."""
    return spark.read.text(path, recursiveFileLookup=True)


def read_catalog_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under ``path`` into six string columns, mapped by position.

    Blank lines and each file's header are skipped, short records are padded with nulls and extra
    fields are ignored. Raises if the path does not exist.
    """
    return spark.read.csv(
        path, schema=_CSV_FIELDS, header=True, recursiveFileLookup=True, **_CSV_DIALECT
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw catalog from the CSV files under ``path``, dropping malformed records."""
    return drop_malformed(read_catalog_records(spark, path))


def read_malformed_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the records that :func:`read_catalog` drops, with all fields as strings."""
    return read_catalog_records(spark, path).filter(is_malformed())


def is_malformed() -> Column:
    """Return a predicate matching records whose id is not a valid 64-bit integer. Null ids are allowed."""
    return col("id").isNotNull() & strict_long(col("id")).isNull()


def drop_malformed(records: DataFrame) -> DataFrame:
    """Drop malformed records and cast the rest to the raw catalog schema."""
    return (
        records.filter(~is_malformed())
        .withColumn("id", strict_long(col("id")))
        .select(RAW_CATALOG.names)
    )


def split_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines stored in a table using the same rules as :func:`read_catalog_records`.

    Keeps ``file_name`` and ``line_no`` and adds ``n_fields``, the record's field count
    before padding or truncation.
    """
    non_blank = lines.filter(col("value").rlike(_NOT_BLANK_PATTERN))
    headers = non_blank.groupBy("file_name").agg(F.min("line_no").alias("header_line"))
    data_lines = lookup_join(non_blank, headers, "file_name").filter(
        col("line_no") > col("header_line")
    )
    n_delimiters = regexp_count(
        regexp_replace("value", _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    return with_columns_evaluated_once(
        data_lines, record=from_csv("value", _CSV_FIELDS, _CSV_DIALECT)
    ).select("file_name", "line_no", (n_delimiters + 1).alias("n_fields"), "record.*")
