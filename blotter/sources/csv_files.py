"""Headed CSV folders that round-trip every value exactly.

Quotes are escaped by doubling (as spreadsheet tools write them), whitespace is
kept, multi-line values are allowed and timestamps carry microseconds. Reading
checks the header against the declared schema, so a file with swapped columns
fails instead of loading silently into the wrong fields.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


# NULL is written as an unquoted empty field and an empty string as a quoted "".
# The reader turns every field equal to its ``nullValue`` into NULL, including a
# quoted empty one, so on read ``nullValue`` is a new random token that no text field
# holds: only the unquoted empty field (which the parser reports as ``nullValue``)
# becomes NULL, and "" stays an empty string.
WRITE_NULL = ""


def read_null() -> str:
    return uuid.uuid4().hex


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder at ``path`` (one file only on request).

    An existing ``path`` is an error: nothing stored is overwritten. Replace a
    folder by writing a new version (``blotter.sources.versioned``).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).option("nullValue", WRITE_NULL).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder under ``schema``; a header naming other columns fails."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", read_null())
            .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder with every column as text (types are cast later)."""
    return spark.read.options(**CSV_OPTIONS).option("nullValue", read_null()).option("inferSchema", "false").csv(path)
