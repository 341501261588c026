"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Missing means SQL NULL or, for floating-point columns, NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)

# County names by the numeric county (fips) code.
COUNTY_NAMES = {6037.0: "Los Angeles", 6059.0: "Orange", 6111.0: "Ventura"}


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True where the column is null, or NaN for floating-point columns."""
    c = F.col(name)
    if is_float_type(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """True where the column holds a value: not null and not NaN."""
    return ~missing(df, name)


def clean_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL (other types pass unchanged)."""
    c = F.col(name)
    if is_float_type(field_type(df, name)):
        return F.nanvl(c, F.lit(None).cast(field_type(df, name)))
    return c


def clean_double(df: DataFrame, name: str) -> Column:
    """The column as a double with NaN turned into NULL."""
    return clean_value(df, name).cast("double")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL for a double-valued expression."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of the numeric columns, in table order, less the excluded ones."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def double_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType) and f.name not in skip]


def county_name(code: Column) -> Column:
    """Los Angeles, Orange or Ventura from a numeric county code; NULL otherwise."""
    expr = None
    for value, label in COUNTY_NAMES.items():
        expr = (F.when(code == F.lit(value), F.lit(label)) if expr is None
                else expr.when(code == F.lit(value), F.lit(label)))
    return expr


def whole_number_text(code: Column) -> Column:
    """A numeric code written as a whole number, such as 96025.0 -> '96025'."""
    return nan_to_null(code).try_cast("long").cast("string")


def tract_code(block: Column) -> Column:
    """Six-digit census tract from a compound tract-and-block number.

    The whole-number text is '<4 county digits><6 tract digits><4 block digits>';
    the tract is characters 5 to 10, kept as text so leading zeros survive.
    """
    return F.substring(whole_number_text(block), 5, 6)


def parse_date_strict(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a timestamp without time zone; raises on text that is not a real date."""
    return F.to_timestamp_ntz(text, F.lit(fmt))


def try_parse_date(text: Column) -> Column:
    """'YYYY-MM-DD' text to a DATE, NULL when it is not a real calendar date."""
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(well_formed, F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def abs_error(c: Column) -> Column:
    return F.abs(nan_to_null(c))


def inverse_log10(c: Column) -> Column:
    """Undo a base-10 logarithm: 10 ** c."""
    return F.pow(F.lit(10.0), nan_to_null(c))


def split_hash(key: Column, seed: int = 333) -> Column:
    """Repeatable uniform number in [0, 1) from a key.

    The first eight hex digits of md5('<seed>:<key>') read as an unsigned
    integer and divided by 2**32.  It does not depend on partitioning or order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2 ** 32))


def split_hash_int(key: Column, seed: int = 333) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def split_label(h: Column, test: float = 0.2, validate: float = 0.4) -> Column:
    """test below ``test``, validate below ``validate``, train otherwise."""
    return (F.when(h < F.lit(test), F.lit("test"))
            .when(h < F.lit(validate), F.lit("validate"))
            .otherwise(F.lit("train")))


def round_half_even(x: float) -> int:
    """Python's round: halves go to the even neighbour (2.5 -> 2)."""
    return int(round(x))
