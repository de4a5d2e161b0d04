"""Decoders for captured meter payloads and 1-Wire probe dumps.

Everything is a column expression, so decoding runs inside whole-stage
codegen on the executors: no Python per row.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_23 = 8388608
_SUBNORMAL_UNIT = 2.0 ** -149


def float32_from_words(hi: Column, lo: Column) -> Column:
    """IEEE-754 single precision from two unsigned 16-bit words, hi first.

    The value is widened exactly to DOUBLE. NaN and infinity give NULL;
    subnormal patterns decode normally.
    """
    sign = F.when(F.shiftright(hi, 15) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(hi, 7).bitwiseAND(255)
    mantissa = hi.bitwiseAND(127).cast("long") * 65536 + lo.cast("long")
    normal = (mantissa + _TWO_POW_23).cast("double") * F.pow(F.lit(2.0), exponent - 150)
    subnormal = mantissa.cast("double") * F.lit(_SUBNORMAL_UNIT)
    return (F.when(exponent == 255, F.lit(None).cast("double"))
            .when(exponent == 0, sign * subnormal)
            .otherwise(sign * normal))


def _is_word(c: Column) -> Column:
    return c.isNotNull() & (c >= 0) & (c <= 65535)


def register_value(registers: Column | str) -> Column:
    """Decode a two-word register list; NULL for anything but two valid words."""
    regs = F.col(registers) if isinstance(registers, str) else registers
    hi, lo = F.get(regs, 0), F.get(regs, 1)
    valid = regs.isNotNull() & (F.size(regs) == 2) & _is_word(hi) & _is_word(lo)
    return F.when(valid, float32_from_words(hi, lo))


def float32_from_bytes(payload: Column, offset: Column) -> Column:
    """Big-endian float32 at a 0-based byte offset of a BINARY payload.

    NULL when fewer than ``offset + 4`` bytes exist or the bytes encode NaN
    or infinity.
    """
    chunk = F.substring(payload, offset + 1, F.lit(4))
    bits = F.conv(F.hex(chunk), 16, 10).cast("long")
    valid = (offset >= 0) & (F.length(payload) >= offset + 4)
    return F.when(valid, float32_from_words(F.shiftright(bits, 16), bits.bitwiseAND(65535)))


def probe_temperature(raw: Column | str) -> Column:
    """Degrees Celsius from a w1_slave dump, the way the collector reads it.

    Line 2, space-separated token 10, which must be ``t=<millidegrees>``.
    The checksum line is not consulted.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    field = token(token(raw, "\n", 1), " ", 9)
    ok = field.rlike(r"^t=-?[0-9]+\z")
    milli = F.regexp_extract(field, r"^t=(-?[0-9]+)\z", 1)
    return F.when(ok, milli.try_cast("double") / F.lit(1000.0))


def log_temperature_text(raw: Column | str) -> Column:
    """The temperature field of a probe log line.

    Takes the last line (one trailing line feed ignored), the text after its
    first '=' up to the next '=', and prints millidegrees / 1000 truncated
    toward zero to two decimals ('23.18', '-1.06', '0.50', '0.00'); an
    empty string when that text is not an integer.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    body = F.regexp_replace(raw, r"\n\z", "")
    last = F.element_at(F.split(body, "\n"), -1)
    text = F.regexp_extract(last, r"^[^=]*=([^=]*)", 1)
    ok = text.rlike(r"^-?[0-9]+\z")
    milli = F.when(ok, text).try_cast("decimal(38,0)")
    hundredths = F.floor(F.abs(milli) / 10)
    whole = F.floor(hundredths / 100)
    frac = F.lpad((hundredths - whole * 100).cast("string"), 2, "0")
    sign = F.when((milli < 0) & (hundredths > 0), F.lit("-")).otherwise(F.lit(""))
    return F.when(ok & milli.isNotNull(),
                  F.concat(sign, whole.cast("string"), F.lit("."), frac)).otherwise(F.lit(""))


def probe_serial_topic(device_id: Column | str) -> Column:
    """Message topic of a probe: its serial byte-reversed, upper case.

    ``28-0123456789ab`` becomes ``AB8967452301``. NULL when the id has no
    family prefix.
    """
    dev = F.col(device_id) if isinstance(device_id, str) else device_id
    serial = F.regexp_extract(dev, r"^[^-]*-(.*)$", 1)
    pairs = F.regexp_extract_all(serial, F.lit(r"(.{1,2})"), 1)
    return F.when(F.instr(dev, "-") > 0,
                  F.upper(F.array_join(F.reverse(pairs), "")))


def token(s: Column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of ``s`` split on the literal ``sep``; NULL if absent."""
    return F.get(F.split(s, re.escape(sep)), index)
