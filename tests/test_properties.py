"""Property tests: decoding and time parsing against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorstream import operators as ops
from sensorstream.functions import parse_event_time
from sensorstream.sources.topics import ENVELOPE_SCHEMA
from sensorstream.specs import TEMPERATURE

ACCEPTED = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?"
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def expected_micros(text):
    """The accepted time forms, parsed by hand; None when not accepted."""
    if text is None:
        return None
    match = ACCEPTED.fullmatch(text)
    if not match or not text.isascii():
        return None
    year, month, day, hour, minute, second, fraction, zone = match.groups()
    try:
        moment = dt.datetime(int(year), int(month), int(day), int(hour), int(minute), int(second))
    except ValueError:
        return None
    if int(year) < 1:
        return None
    micros = int((fraction or "").ljust(6, "0") or 0)
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        offset = sign * dt.timedelta(hours=hours, minutes=minutes)
    aware = moment.replace(tzinfo=dt.timezone(offset)) if abs(offset) < dt.timedelta(hours=24) else None
    if aware is None:
        return None
    delta = aware - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + micros


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
time_texts = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
        st.integers(min_value=1900, max_value=2100),
        st.integers(min_value=0, max_value=13).map(lambda n: f"{n:02d}"),
        st.integers(min_value=0, max_value=32).map(lambda n: f"{n:02d}"),
        st.sampled_from(["T", " ", "t", "  "]),
        st.integers(min_value=0, max_value=25).map(lambda n: f"{n:02d}"),
        digits,
        digits,
        st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=0, max_size=8).map(lambda f: "." + f)),
        st.sampled_from(["", "Z", "+07:00", "-03:30", "+00:00", "+14:00", "z", "+0700", "+07"]),
    ),
    st.text(max_size=12),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(time_texts, min_size=1, max_size=40))
def test_parse_event_time_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    rows = df.select("i", F.unix_micros(parse_event_time(F.col("raw"))).alias("us")).collect()
    got = {r.i: r.us for r in rows}
    assert got == {i: expected_micros(t) for i, t in enumerate(texts)}


json_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
)
payloads = st.dictionaries(
    st.sampled_from(["gudang_id", "suhu", "Suhu", "timestamp", "probe", "seq"]),
    json_values,
    max_size=6,
)


def expected_decode(payload: dict):
    raw_id = payload.get("gudang_id")
    if isinstance(raw_id, bool):
        warehouse = "true" if raw_id else "false"
    elif isinstance(raw_id, (int, str)) or raw_id is None:
        warehouse = None if raw_id is None else str(raw_id)
    else:
        warehouse = "float"
    value = payload.get("suhu")
    is_int = isinstance(value, int) and not isinstance(value, bool)
    temperature = value if is_int and -(2**31) <= value < 2**31 else None
    return warehouse, temperature


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(payloads, min_size=1, max_size=30))
def test_decode_matches_rule(spark, items):
    # Random made-up payloads for the test.
    rows = [
        (None, json.dumps(p).encode(), "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, p in enumerate(items)
    ]
    decoded = ops.decode(spark.createDataFrame(rows, ENVELOPE_SCHEMA), TEMPERATURE, keep=("offset",))
    got = {r.offset: (r.warehouse_id, r.temperature) for r in decoded.collect()}
    assert len(got) == len(items)
    for i, payload in enumerate(items):
        warehouse, temperature = expected_decode(payload)
        if warehouse == "float":
            assert got[i][0] is not None
            assert float(got[i][0]) == payload["gudang_id"]
        else:
            assert got[i][0] == warehouse, payload
        assert got[i][1] == temperature, payload
