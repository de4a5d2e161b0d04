"""Column functions on hand-built rows, checked against independent decoders."""

import random
import struct

from pyspark.sql import functions as F

from wattgrid.functions.decode import (
    float32_from_bytes,
    log_temperature_text,
    probe_serial_topic,
    probe_temperature,
    register_value,
)


def _float_of(hi, lo):
    value = struct.unpack(">f", struct.pack(">HH", hi, lo))[0]
    return None if value != value or value in (float("inf"), float("-inf")) else value


def test_register_examples(spark):
    rows = [([0x4248, 0],), ([0x4366, 0x8000],), ([0xBFC0, 0],), ([0x4247, 0xEB85],),
            ([0x7FC0, 0],), ([0x7F80, 0],), ([0x4248],), (None,), ([0x4248, 0, 1],),
            ([70000, 0],), ([None, 0],), ([0x0000, 0x0001],)]
    df = spark.createDataFrame(rows, "registers array<int>")
    got = [r[0] for r in df.select(register_value("registers")).collect()]
    assert got[:4] == [50.0, 230.5, -1.5, 49.97999954223633]
    assert got[4:11] == [None] * 7
    assert got[11] == 2.0 ** -149


def test_register_matches_struct(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randrange(65536), rnd.randrange(65536)) for _ in range(3000)]
    pairs += [(e << 7 | s << 15, rnd.randrange(65536)) for e in (0, 1, 254, 255) for s in (0, 1)]
    df = spark.createDataFrame([([h, lo],) for h, lo in pairs], "registers array<int>")
    got = [r[0] for r in df.select(register_value("registers")).collect()]
    assert got == [_float_of(h, lo) for h, lo in pairs]


def test_bytes_examples(spark):
    rows = [(bytes.fromhex("42480000"), 0), (bytes.fromhex("43668000"), 0),
            (bytes.fromhex("7FC00000"), 0), (bytes.fromhex("4248"), 0),
            (bytes.fromhex("0042480000"), 1), (bytes.fromhex("42480000"), 1)]
    df = spark.createDataFrame(rows, "payload binary, offset int")
    got = [r[0] for r in df.select(float32_from_bytes(F.col("payload"), F.col("offset"))).collect()]
    assert got == [50.0, 230.5, None, None, 50.0, None]


# A made-up two-line probe dump for the tests; some cases corrupt it on purpose.
DUMP = "72 01 4b 46 7f ff 0e 10 57 : crc=57 YES\n72 01 4b 46 7f ff 0e 10 57 t={}\n"


def test_probe_temperature(spark):
    rows = [(DUMP.format(23125),), (DUMP.format(-1062),), ("72 01 4b : crc=57 YES",), ("",),
            (DUMP.format("x12").replace("YES", "NO"),), (DUMP.format(85000).replace("YES", "NO"),)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r[0] for r in df.select(probe_temperature("raw")).collect()]
    assert got == [23.125, -1.062, None, None, None, 85.0]


def test_log_temperature_text(spark):
    rows = [(DUMP.format(23187),), (DUMP.format(-1062),), (DUMP.format(500),),
            (DUMP.format(-4),), ("one line t=7\n\n",), ("no value",), ("a=12=3",)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r[0] for r in df.select(log_temperature_text("raw")).collect()]
    assert got == ["23.18", "-1.06", "0.50", "0.00", "", "", "0.01"]


def test_probe_topic(spark):
    df = spark.createDataFrame([("28-0123456789ab",), ("28-0123456789AB",), ("noprefix",)],
                               "device_id string")
    got = [r[0] for r in df.select(probe_serial_topic("device_id")).collect()]
    assert got == ["AB8967452301", "AB8967452301", None]


def test_time_helpers(spark):
    import datetime as dt

    from wattgrid.functions.time import format_time, mean_time_of_day, row_stamp, to_local

    t = dt.datetime(2024, 10, 27, 0, 30, 15, 250000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t,)], "t timestamp")
    got = df.select(format_time(to_local("t"), "row"), format_time(to_local("t"), "log"),
                    format_time(to_local("t"), "day"), row_stamp(F.col("t"))).first()
    assert got[0] == "2024-10-27 02:30:15" and got[1] == "2024-10-27--02-30-15"
    assert got[2] == "2024-10-27"
    assert got[3] == dt.datetime(2024, 10, 27, 0, 30, 15)
    hours = spark.createDataFrame(
        [(dt.datetime(2024, 1, 5, 9, m, tzinfo=dt.timezone.utc),) for m in (0, 20, 59)],
        "t timestamp")
    assert hours.agg(mean_time_of_day(to_local("t"))).first()[0] == 10


def test_token(spark):
    from wattgrid.functions.decode import token

    df = spark.createDataFrame([("a.b.c",), ("a",)], "s string")
    assert [r[0] for r in df.select(token(F.col("s"), ".", 2)).collect()] == ["c", None]
