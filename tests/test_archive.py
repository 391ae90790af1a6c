"""Binary archives: round trips and a hand-written byte vector."""

from __future__ import annotations

import datetime as dt
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowcompare import rows_of
from citywx.schemas import INCIDENT_SCHEMA, OBSERVATION_SCHEMA
from citywx.sources import archive

# Made-up incident rows: unicode, quotes, newlines, nulls and negative values.
INCIDENTS = [
    (7, dt.date(2015, 3, 8), 2, "THEFT", 'BAG, "SMALL"\nsecond line', "Chicago", "IL", 32, 41.88, -87.63),
    (-1, dt.date(2001, 1, 1), 0, "théft ", "“curly”", "Chicago", "IL", 0, -0.5, 0.0),
    (2**40, dt.date(2016, 12, 31), 23, "BATTERY", None, "Chicago", "IL", None, None, 1e-300),
    (7, dt.date(2015, 3, 8), 2, "THEFT", 'BAG, "SMALL"\nsecond line', "Chicago", "IL", 32, 41.88, -87.63),
]


def test_incident_round_trip(spark, tmp_path):
    df = spark.createDataFrame(INCIDENTS, INCIDENT_SCHEMA)
    path = str(tmp_path / "incidents")
    archive.export_incidents(df, path)
    back = archive.import_incidents(spark, path)
    assert back.schema == df.schema or [f.dataType for f in back.schema] == [f.dataType for f in df.schema]
    assert rows_of(back, 15) == rows_of(df, 15)


def test_observation_round_trip_per_year(spark, tmp_path):
    rows = [
        (725300, dt.date(2015, 3, 8), 30.0, 10.0, 5.0, 0, 1, 0, 0, 0, 0, 2015),
        (725300, dt.date(2014, 12, 31), -12.5, 0.1, 999.0, 1, 1, 1, 1, 1, 1, 2015),
        (725340, dt.date(2016, 1, 1), 20.0, 2.0, 12.0, 1, 0, 1, 0, 0, 0, 2016),
    ]
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    folder = str(tmp_path / "weather")
    paths = archive.export_observations(df, folder, [2015, 2016])
    assert [p.rsplit("/", 1)[1] for p in paths] == ["weather-2015", "weather-2016"]
    assert rows_of(archive.import_observations(spark, folder)) == rows_of(df)


def test_encoding_matches_a_hand_written_record(spark):
    df = spark.createDataFrame([(5, "AB", 1.5, None)], "a bigint, s string, d double, n int")
    fields = ((1, "a", archive.T_I64), (2, "s", archive.T_STRING), (3, "d", archive.T_DOUBLE),
              (4, "n", archive.T_I32))
    got = bytes(archive.encode_records(df, fields).first()["value"])
    expected = (
        bytes([10, 0, 1]) + (5).to_bytes(8, "big")
        + bytes([11, 0, 2]) + (2).to_bytes(4, "big") + b"AB"
        + bytes([4, 0, 3]) + bytes.fromhex("3FF8000000000000")
        + bytes([0])
    )
    assert got == expected
    back = archive.decode_records(archive.encode_records(df, fields), fields).first()
    assert tuple(back) == (5, "AB", 1.5, None)


def test_archive_keys_are_constant_and_records_complete(spark, tmp_path):
    df = spark.createDataFrame(INCIDENTS, INCIDENT_SCHEMA)
    path = str(tmp_path / "keys")
    archive.export_incidents(df, path)
    stored = archive.read_sequence_file(spark, path, with_keys=True).collect()
    assert [r["key"] for r in stored] == [1] * len(INCIDENTS)
    with open(sorted((tmp_path / "keys").glob("part-*"))[0], "rb") as f:
        header = f.read(120)
    # An uncompressed SequenceFile of IntWritable keys and BytesWritable values.
    assert header.startswith(b"SEQ\x06") and b"org.apache.hadoop.io.IntWritable" in header
    assert b"org.apache.hadoop.io.BytesWritable" in header


LAYOUT = ((1, "a", archive.T_I64), (2, "s", archive.T_STRING), (3, "d", archive.T_DOUBLE), (4, "n", archive.T_I32))
_VALUES = {
    archive.T_I64: st.integers(-2**63, 2**63 - 1), archive.T_I32: st.integers(-2**31, 2**31 - 1),
    archive.T_DOUBLE: st.floats(allow_nan=False), archive.T_STRING: st.text("aZ é€😀\n", max_size=9),
}
# Fields 1 to 6 in any order, of any type, absent or repeated: 5 and 6 are unknown to the layout.
_FIELD = st.sampled_from(sorted(_VALUES)).flatmap(lambda t: st.tuples(st.integers(1, 6), st.just(t), _VALUES[t]))


def _record(fields) -> bytes:
    out = b""
    for fid, ttype, value in fields:
        if ttype == archive.T_STRING:
            data = struct.pack(">i", len(value.encode())) + value.encode()
        else:
            data = struct.pack({archive.T_I64: ">q", archive.T_I32: ">i", archive.T_DOUBLE: ">d"}[ttype], value)
        out += struct.pack(">bh", ttype, fid) + data
    return out + b"\0"


@given(st.lists(st.none() | st.lists(_FIELD, max_size=8), max_size=12), st.integers(0, 3))
def test_batches_decode_like_single_records(records, skipped):
    values = pa.array([None if r is None else _record(r) for r in records], pa.binary()).slice(skipped)
    got = [column.to_pylist() for column in archive.decode_batch(values, LAYOUT)]
    for (fid, _, ttype), column in zip(LAYOUT, got, strict=True):
        expected = [([v for f, t, v in r or () if (f, t) == (fid, ttype)] or [None])[-1] for r in records[skipped:]]
        assert column == expected


@pytest.mark.parametrize("spoiled", [b"", b"\x0a\0\1\0\0", b"\x0b\0\2\0\0\0\x09ab\0", b"\x0b\0\2\xff\xff\xff\xff\0", b"\x0c\0\1\0\0\0\0\0"])
def test_spoiled_records_are_refused(spoiled):
    with pytest.raises(ValueError):
        archive.decode_batch(pa.array([_record([(1, archive.T_I64, 5)]), spoiled], pa.binary()), LAYOUT)
