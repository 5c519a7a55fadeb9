"""Schema introspection: table columns as canonical field definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_type(field: T.StructField, json_columns: tuple[str, ...] = ("properties",)) -> str:
    """Canonical token of a column: string, integer (32-bit), bigint, double, boolean,
    timestamp, date, binary, jsonb, geometry, map or array."""
    t = field.dataType
    if isinstance(t, T.StringType):
        return "jsonb" if field.name in json_columns else "string"
    if isinstance(t, (T.IntegerType, T.ShortType, T.ByteType)):
        return "integer"
    if isinstance(t, T.LongType):
        return "bigint"
    if isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    if isinstance(t, T.BooleanType):
        return "boolean"
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(t, T.DateType):
        return "date"
    if isinstance(t, T.BinaryType):
        return "binary"
    if isinstance(t, T.MapType):
        return "map"
    if isinstance(t, T.StructType) and {f.name for f in t.fields} >= {"xmin", "ymin", "xmax", "ymax"}:
        return "geometry"
    if isinstance(t, T.ArrayType):
        e = t.elementType
        if isinstance(e, T.StructType) and {f.name for f in e.fields} >= {"x", "y"}:
            return "geometry"
        return "array"
    return t.simpleString()


def describe_columns(df: DataFrame) -> DataFrame:
    """(position, name, data_type, nullable) with nullable measured on the data.

    The column walk is schema metadata; whether a column holds a null is one
    distributed aggregate over all columns.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame([(i + 1, f.name, canonical_type(f)) for i, f in enumerate(fields)],
                                 "position int, name string, data_type string")
    flags = df.agg(*[F.max(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    long = flags.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("name"), F.coalesce(F.col(f"n{i}"), F.lit(False)).alias("nullable"))
                                            for i, f in enumerate(fields)])).alias("s")).select("s.*")
    return meta.join(long, "name").select("position", "name", "data_type", "nullable")
