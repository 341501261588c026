"""CSV reading and writing with a declared schema.

CSV is written with a header and read back with the declared schema (no
inference), so codes with leading zeros stay text, empty fields read as NULL
and doubles round-trip exactly.  Writing keeps leading and trailing spaces and
quotes fields the standard way (a quote inside a field is doubled).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# Stands for a quoted empty field while reading, where Spark would else take it for a missing one.
_EMPTY = "\x00"


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header (the key stays an ordinary column)."""
    (df.write.mode(mode)
     .options(**_CSV_OPTIONS, emptyValue='""')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read CSV with a header and the declared schema; infer types only when none is given.

    Parsing is strict: a malformed line fails the read instead of becoming NULLs.  Large files are
    split between tasks at line ends; set ``multiline`` if fields contain line breaks, which
    makes each file one task.
    """
    reader = spark.read.options(**_CSV_OPTIONS, emptyValue=_EMPTY).option("mode", "FAILFAST").option("multiLine", str(multiline).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    rows = reader.csv(path)
    texts = [c for c, t in rows.dtypes if t == "string"]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)) for c in texts})
