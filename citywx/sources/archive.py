"""Binary archives: SequenceFiles of constant integer keys and records in
the Thrift binary protocol.

Encoding is built from Spark SQL expressions, so it runs on the JVM inside
whole-stage stages: each field is its type byte and 16-bit id followed by
its big-endian value (strings length-prefixed UTF-8), a null field is left
out, and a 0 byte ends the record.  Only the SequenceFile boundary needs
the RDD API.  Decoding reads all records of an Arrow batch together, field by
field.

Field ids and types of the two record layouts are listed in
INCIDENT_FIELDS and OBSERVATION_FIELDS.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citywx.schemas import FLAGS

# Thrift binary protocol type codes.
T_STOP, T_DOUBLE, T_I32, T_I64, T_STRING = 0, 4, 8, 10, 11
# Bytes of the types with a fixed width.
_WIDTHS = {T_DOUBLE: 8, T_I32: 4, T_I64: 8}

# Record layouts: (field id, column, Thrift type).  date is stored as year,
# month and day, which are rebuilt into a date on import.
INCIDENT_FIELDS = (
    (1, "id", T_I64), (2, "year", T_I32), (3, "month", T_I32), (4, "day", T_I32), (5, "hour", T_I32),
    (6, "primary_type", T_STRING), (7, "description", T_STRING), (8, "city", T_STRING),
    (9, "state", T_STRING), (10, "community_code", T_I32), (11, "latitude", T_DOUBLE),
    (12, "longitude", T_DOUBLE),
)
OBSERVATION_FIELDS = (
    (1, "station", T_I32), (2, "year", T_I32), (3, "month", T_I32), (4, "day", T_I32),
    (5, "mean_temperature", T_DOUBLE), (6, "mean_visibility", T_DOUBLE), (7, "mean_wind_speed", T_DOUBLE),
) + tuple((8 + i, f, T_I32) for i, f in enumerate(FLAGS)) + ((14, "file_year", T_I32),)

_SPARK_TYPES = {T_I64: T.LongType(), T_I32: T.IntegerType(), T_DOUBLE: T.DoubleType(), T_STRING: T.StringType()}


def _long_bytes(c: Column, width: int) -> Column:
    digits = F.lpad(F.hex(c.cast("long")), 16, "0")
    return F.unhex(F.substring(digits, 17 - 2 * width, 2 * width))


def _value_bytes(c: Column, ttype: int) -> Column:
    if ttype == T_I64:
        return _long_bytes(c, 8)
    if ttype == T_I32:
        return _long_bytes(c, 4)
    if ttype == T_DOUBLE:
        bits = F.call_function("java_method", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"),
                               c.cast("double"))
        return _long_bytes(bits.cast("long"), 8)
    if ttype == T_STRING:
        data = F.encode(c, "UTF-8")
        return F.concat(_long_bytes(F.octet_length(data), 4), data)
    raise ValueError(f"unsupported field type {ttype}")


def encode_records(df: DataFrame, fields) -> DataFrame:
    """One binary ``value`` per row: the row as a Thrift binary struct."""
    parts = []
    for fid, name, ttype in fields:
        header = F.unhex(F.lit(f"{ttype:02X}{fid:04X}"))
        parts.append(F.when(F.col(name).isNull(), F.unhex(F.lit(""))).otherwise(
            F.concat(header, _value_bytes(F.col(name), ttype))))
    parts.append(F.unhex(F.lit("00")))
    return df.select(F.concat(*parts).alias("value"))


def _with_date_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "day", F.dayofmonth("date"))


def write_sequence_file(values: DataFrame, path: str) -> None:
    """Write binary values as an uncompressed SequenceFile keyed by IntWritable(1)."""
    values.rdd.map(lambda r: (1, bytearray(r[0]))).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, with_keys: bool = False) -> DataFrame:
    """Values (and, on request, keys) of SequenceFiles of IntWritable keys
    and BytesWritable values."""
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.BytesWritable")
    if with_keys:
        return spark.createDataFrame(rdd.map(lambda kv: (kv[0], bytes(kv[1]))), "key int, value binary")
    return spark.createDataFrame(rdd.map(lambda kv: (bytes(kv[1]),)), "value binary")


def _gathered(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The big-endian integers of ``width`` bytes at ``starts``, as int64."""
    raw = np.ascontiguousarray(data[starts[:, None] + np.arange(width)])
    return raw.view(f">i{width}").ravel().astype(np.int64)


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The UTF-8 strings at ``starts``; a size of -1 is null."""
    lengths = np.maximum(sizes, 0)
    ends = np.cumsum(lengths)
    # Each byte's place in the strings laid end to end, moved to its place in the batch.
    content = data[np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)]
    whole = pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(np.concatenate(([0], ends)).astype(np.int64)), pa.py_buffer(content))
    whole.validate(full=True)
    return pc.if_else(pa.array(sizes >= 0), whole, None).cast(pa.string())


def decode_batch(values: pa.Array, fields) -> list[pa.Array]:
    """One array per field from a batch of binary records, read field by field.

    All records of the batch advance together: a round reads the next field of each, whatever it is.  A field that
    a record lacks is null, as are all fields of a null record; fields not asked for are passed over; of a repeated
    field the last counts.  Records that end early or hold other types are refused.
    """
    values = values.cast(pa.large_binary())
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    found = {fid: (ttype, np.zeros(len(values), np.int64), np.full(len(values), -1, np.int64)) for fid, _, ttype in fields}
    rows = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
    at, ends = bounds[:-1][rows], bounds[1:][rows]

    def within(places: np.ndarray) -> None:
        if (places > ends).any():
            raise ValueError("a record ends early")

    while len(rows):
        within(at + 1)
        types = data[at]
        more = types != T_STOP
        rows, at, ends, types = rows[more], at[more], ends[more], types[more]
        within(at + 3 + np.where(types == T_STRING, 4, 0))
        if unknown := set(np.unique(types).tolist()) - {*_WIDTHS, T_STRING}:
            raise ValueError(f"unsupported field types {sorted(unknown)}")
        ids, starts, sizes = _gathered(data, at + 1, 2), at + 3, np.zeros(len(at), np.int64)
        for ttype, width in _WIDTHS.items():
            sizes[types == ttype] = width
        text = types == T_STRING
        sizes[text] = _gathered(data, starts[text], 4)
        starts = starts + 4 * text
        if (sizes < 0).any():
            raise ValueError("a string has a negative length")
        at = starts + sizes
        within(at)
        for fid, (ttype, places, lengths) in found.items():
            own = (ids == fid) & (types == ttype)
            places[rows[own]], lengths[rows[own]] = starts[own], sizes[own]

    columns = []
    for ttype, places, lengths in found.values():
        if ttype == T_STRING:
            columns.append(_strings(data, places, lengths))
            continue
        there = lengths >= 0
        numbers = np.zeros(len(values), np.int64)
        numbers[there] = _gathered(data, places[there], _WIDTHS[ttype])
        numbers = numbers.view(np.float64) if ttype == T_DOUBLE else numbers.astype(f"i{_WIDTHS[ttype]}")
        columns.append(pa.array(numbers, mask=~there))
    return columns


def decode_records(values: DataFrame, fields) -> DataFrame:
    """Decode binary Thrift structs into typed columns (absent field: null)."""
    schema = T.StructType([T.StructField(name, _SPARK_TYPES[ttype]) for _, name, ttype in fields])
    names = [name for _, name, _ in fields]

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            columns = decode_batch(pa.array(frame["value"], pa.binary()), fields)
            # Arrow types keep whole numbers whole beside nulls.
            yield pa.Table.from_arrays(columns, names).to_pandas(types_mapper=pd.ArrowDtype)

    return values.select("value").mapInPandas(decode, schema)


def export_incidents(incidents: DataFrame, path: str) -> None:
    """Write typed incidents as an incident archive."""
    write_sequence_file(encode_records(_with_date_parts(incidents), INCIDENT_FIELDS), path)


def import_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read an incident archive back into typed incident rows."""
    rows = decode_records(read_sequence_file(spark, path), INCIDENT_FIELDS)
    return rows.select(
        "id", F.make_date("year", "month", "day").alias("date"), "hour", "primary_type", "description",
        "city", "state", "community_code", "latitude", "longitude")


def export_observations(observations: DataFrame, folder: str, years: list[int]) -> list[str]:
    """Write one observation archive per file year; returns the paths.

    ``observations`` should be stored partitioned by file_year, so each
    year's pass reads only that year's files.
    """
    paths = []
    for y in years:
        path = f"{folder.rstrip('/')}/weather-{y}"
        one_year = _with_date_parts(observations.filter(F.col("file_year") == y))
        write_sequence_file(encode_records(one_year, OBSERVATION_FIELDS), path)
        paths.append(path)
    return paths


def import_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the observation archives of all years back into typed rows."""
    rows = decode_records(read_sequence_file(spark, f"{folder.rstrip('/')}/weather-*"), OBSERVATION_FIELDS)
    return rows.select(
        "station", F.make_date("year", "month", "day").alias("date"), "mean_temperature", "mean_visibility",
        "mean_wind_speed", *FLAGS, "file_year")
