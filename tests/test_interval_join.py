"""The bucketed interval join against its definition."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorstream import operators as ops
from sensorstream.specs import JoinSpec

T0 = dt.datetime(2024, 1, 1)
T_SCHEMA = "warehouse_id string, temperature int, event_time timestamp"
H_SCHEMA = "warehouse_id string, humidity int, event_time timestamp"


def at(seconds: float | None):
    return None if seconds is None else T0 + dt.timedelta(microseconds=round(seconds * 1_000_000))


def brute_force(temps, hums, tolerance_s: float) -> Counter:
    tol = dt.timedelta(microseconds=round(tolerance_s * 1_000_000))
    out: Counter = Counter()
    for t_id, t_val, t_time in temps:
        for h_id, h_val, h_time in hums:
            if t_id is None or h_id is None or t_time is None or h_time is None:
                continue
            if t_id == h_id and h_time - tol <= t_time <= h_time + tol:
                out[(t_id, t_val, h_val, t_time)] += 1
    return out


def joined(spark, temps, hums, join: JoinSpec) -> Counter:
    t = spark.createDataFrame(temps, T_SCHEMA)
    h = spark.createDataFrame(hums, H_SCHEMA)
    rows = ops.interval_join(t, h, join).collect()
    return Counter((r.warehouse_id, r.temperature, r.humidity, r.event_time) for r in rows)


def test_join_boundaries(spark):
    temps = [("G1", 1, at(100)), (None, 2, at(100)), ("G1", 3, None), ("G3", 4, at(100))]
    hums = [
        ("G1", 1, at(90)),
        ("G1", 2, at(110)),
        ("G1", 3, at(89.999999)),
        ("G1", 4, at(110.000001)),
        ("G2", 5, at(100)),
        (None, 6, at(100)),
        ("G1", 7, None),
        ("G1", 8, at(100)),
        ("G1", 9, at(100)),
    ]
    got = joined(spark, temps, hums, JoinSpec())
    assert got == Counter({("G1", 1, h, at(100)): 1 for h in (1, 2, 8, 9)})


def test_pairs_are_many_to_many_with_repeats(spark):
    temps = [("G1", 81, at(0)), ("G1", 81, at(0))]
    hums = [("G1", 71, at(5)), ("G1", 71, at(5)), ("G1", None, at(-5))]
    got = joined(spark, temps, hums, JoinSpec())
    assert got == Counter({("G1", 81, 71, at(0)): 4, ("G1", 81, None, at(0)): 2})


def test_ids_are_exact_text(spark):
    temps = [("GD-0001", 1, at(0)), ("gd-0001", 2, at(0)), (" GD-0001", 3, at(0)), ("GD-Ü", 4, at(0))]
    hums = [("GD-0001", 1, at(0)), ("GD-Ü", 2, at(0))]
    got = joined(spark, temps, hums, JoinSpec())
    assert got == Counter({("GD-0001", 1, 1, at(0)): 1})


@pytest.mark.parametrize(
    "join",
    [
        JoinSpec(),
        JoinSpec(bucket_s=3.0),
        JoinSpec(bucket_s=50.0),
        JoinSpec(tolerance_s=0.0),
        JoinSpec(tolerance_s=2.5),
        JoinSpec(hot_keys=(("A", 4), ("B", 1))),
        JoinSpec(bucket_s=3.0, hot_keys=(("C", 3),)),
    ],
)
def test_bucketed_join_equals_definition(spark, join):
    rng = random.Random(7)
    ids = ["A", "B", "C", None]

    def rows(n):
        out = []
        for _ in range(n):
            seconds = rng.choice([rng.uniform(-60, 60), float(rng.randint(-60, 60)), None])
            out.append((rng.choice(ids), rng.choice([None, rng.randint(60, 90)]), at(seconds)))
        return out

    temps, hums = rows(300), rows(300)
    assert joined(spark, temps, hums, join) == brute_force(temps, hums, join.tolerance_s)


def test_join_on_odd_tables_equals_plain_join(spark, odd_dir):
    from sensorstream.plans.batch import readings
    from sensorstream.specs import HUMIDITY, TEMPERATURE

    t = readings(spark, odd_dir, TEMPERATURE)
    h = readings(spark, odd_dir, HUMIDITY)
    bucketed = ops.interval_join(t, h)
    band = F.expr("INTERVAL 10 SECONDS")
    plain = (
        t.alias("t")
        .join(
            h.alias("h"),
            (F.col("t.warehouse_id") == F.col("h.warehouse_id"))
            & (F.col("t.event_time") >= F.col("h.event_time") - band)
            & (F.col("t.event_time") <= F.col("h.event_time") + band),
        )
        .select("t.warehouse_id", "t.temperature", "h.humidity", "t.event_time")
    )
    assert bucketed.count() == plain.count()
    assert bucketed.exceptAll(plain).count() == 0


def test_hot_key_is_spread_over_splits(spark):
    temps = [("A", v, at(v / 1000)) for v in range(400)] + [("B", 1, at(0))]
    hums = [("A", 1, at(0.2)), ("B", 2, at(0.1))]
    join = JoinSpec(hot_keys=(("A", 4),))
    assert joined(spark, temps, hums, join) == brute_force(temps, hums, join.tolerance_s)
    t = spark.createDataFrame(temps, T_SCHEMA)
    plan = ops.interval_join(t, spark.createDataFrame(hums, H_SCHEMA), join)._jdf.queryExecution()
    assert "t_split" in plan.optimizedPlan().toString()
    spread = t.select(F.pmod(F.xxhash64(*[F.col(c) for c in t.columns]), F.lit(4)).alias("s")).distinct()
    assert spread.count() == 4
