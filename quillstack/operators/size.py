"""Table sizes: row counts and payload bytes in readable units."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed widths, in bytes, of non-string values.
_FIXED_WIDTH = {T.LongType: 8, T.IntegerType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
                T.DoubleType: 8, T.BooleanType: 1, T.DateType: 4}


def _value_bytes(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.coalesce(F.octet_length(col), F.lit(0)).cast("bigint")
    if isinstance(dtype, T.ArrayType):
        sizes = F.transform(col, lambda e: _value_bytes(e, dtype.elementType))
        return F.coalesce(F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0).cast("bigint"))
    width = _FIXED_WIDTH.get(type(dtype), 8)
    return F.when(col.isNull(), F.lit(0)).otherwise(F.lit(width)).cast("bigint")


def row_bytes(df: DataFrame) -> Column:
    """Payload bytes of a row: UTF-8 length of strings plus fixed widths."""
    parts = [_value_bytes(F.col(f.name), f.dataType) for f in df.schema.fields]
    return reduce(lambda a, b: a + b, parts)


def pretty_size(size: Column) -> Column:
    """Readable size: ``N bytes`` below 10240, then kB, MB, GB, TB.

    Steps of 1024, rounded half up; the unit switches when the rounded value
    would reach 10240 of the smaller unit.
    """
    limit = 10 * 1024
    half_limit = 2 * limit - 1
    units = ["kB", "MB", "GB", "TB"]
    expr = F.when(size < limit, F.concat(size.cast("string"), F.lit(" bytes")))
    for i, unit in enumerate(units):
        halves = F.shiftright(size, 9 + 10 * i)  # size in half-units, rounded down
        rounded = F.shiftright(halves + 1, 1)
        if i < len(units) - 1:
            expr = expr.when(halves < half_limit, F.concat(rounded.cast("string"), F.lit(f" {unit}")))
        else:
            expr = expr.otherwise(F.concat(rounded.cast("string"), F.lit(f" {unit}")))
    return expr


def table_size(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, rows, bytes, pretty."""
    agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.coalesce(F.sum(row_bytes(df)), F.lit(0)).cast("bigint").alias("bytes"))
    return agg.select(F.lit(name).alias("table_name"), "rows", "bytes", pretty_size(F.col("bytes")).alias("pretty"))
