"""Inner interval join of temperature and humidity readings.

A pair is one temperature reading and one humidity reading with equal,
non-NULL warehouse ids (exact text) and non-NULL event times at most
``tolerance`` apart, both ends inclusive.  The join is many-to-many and
keeps every pair, duplicates included.

Spark extracts the warehouse id as the equi-join key but leaves the time
band as a residual filter, so a plain join compares every reading of a
warehouse with every other one: quadratic per warehouse, and one busy
warehouse becomes one huge task.  Here the time axis is cut into buckets of
width ``W`` (default twice the tolerance) and the bucket becomes a second
equi-join key:

- each temperature reading takes the bucket its own time falls in;
- each humidity reading is copied to every bucket its band
  ``[h - tolerance, h + tolerance]`` touches (two buckets at the default
  width, one when the band fits inside one bucket);
- the exact band condition then filters the candidates.

Because the band of ``h`` is one contiguous range of buckets, a pair with
``|t - h| <= tolerance`` meets in exactly one bucket, so no deduplication
is needed and the result equals the plain join.  A hot warehouse is split
into one join key per time bucket, which spreads it over tasks, and the
candidates per temperature reading drop from "the whole warehouse" to a
window of ``2 * tolerance + W``.

The same code serves a streaming join: both time bounds stay plain
comparisons on the event-time columns, so Spark derives state eviction from
the inputs' watermarks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstream.functions.timestamps import slice_start
from sensorstream.specs import DEFAULT_JOIN, HUMIDITY, TEMPERATURE, JoinSpec, SensorSpec

KEY = "warehouse_id"
TIME = "event_time"


def _interval_literal(micros: int) -> Column:
    seconds = Decimal(micros).scaleb(-6)
    return F.expr(f"INTERVAL '{seconds:.6f}' SECOND")


def time_bucket(ts: Column, width_us: int) -> Column:
    """Start (epoch microseconds) of the ``width_us``-wide bucket ``ts`` falls in."""
    return slice_start(F.unix_micros(ts), width_us)


def band_buckets(ts: Column, tolerance_us: int, width_us: int) -> Column:
    """Starts of the buckets that ``[ts - tol, ts + tol]`` touches."""
    micros = F.unix_micros(ts)
    first = slice_start(micros - F.lit(tolerance_us), width_us)
    last = slice_start(micros + F.lit(tolerance_us), width_us)
    return F.sequence(first, last, F.lit(width_us).cast("bigint"))


def _ways(key: Column, hot: dict[str, int]) -> Column:
    ways = None
    for name, count in hot.items():
        value = F.lit(max(1, int(count)))
        ways = F.when(key == name, value) if ways is None else ways.when(key == name, value)
    return ways.otherwise(F.lit(1))


def _split_hot_keys(
    temperature: DataFrame, left: DataFrame, right: DataFrame, condition: Column, hot: dict[str, int]
) -> tuple[DataFrame, DataFrame, Column]:
    """Spread each busy warehouse over several join keys.

    A temperature reading goes to one of ``n`` splits, chosen by a hash of
    the whole reading (deterministic, so a recomputed task sends it to the
    same split); a humidity reading is copied to all ``n`` splits.  Each
    pair still meets exactly once: in the split of its temperature reading.
    Other warehouses keep a single split.
    """
    left = left.withColumn("t_split", F.pmod(F.col("t_spread"), _ways(F.col("t_key"), hot))).drop("t_spread")
    count = _ways(F.col("h_key"), hot)
    right = right.withColumn(
        "h_split", F.explode(F.sequence(F.lit(0).cast("bigint"), (count - 1).cast("bigint")))
    )
    return left, right, condition & (F.col("t_split") == F.col("h_split"))


def interval_join(
    temperature: DataFrame,
    humidity: DataFrame,
    join: JoinSpec = DEFAULT_JOIN,
    temperature_spec: SensorSpec = TEMPERATURE,
    humidity_spec: SensorSpec = HUMIDITY,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Pair readings of the same warehouse at most ``join.tolerance_s`` apart.

    Inputs are decoded readings (``warehouse_id``, measurement,
    ``event_time``), batch or streaming.  Output: ``warehouse_id``,
    temperature, humidity and the temperature reading's ``event_time``.
    Readings with a NULL id or time never pair.  Each column named in
    ``carry`` is taken from both inputs and output as
    ``<measurement>_<column>`` (for example ``temperature_late``).
    """
    tol = join.tolerance_us
    width = join.bucket_us
    t_col, h_col = temperature_spec.column, humidity_spec.column

    left = temperature.select(
        F.col(KEY).alias("t_key"),
        F.col(t_col).alias("t_value"),
        F.col(TIME).alias("t_time"),
        time_bucket(F.col(TIME), width).alias("t_bucket"),
        *([F.xxhash64(*[F.col(c) for c in temperature.columns]).alias("t_spread")] if join.hot_keys else []),
        *[F.col(c).alias(f"t_carry_{c}") for c in carry],
    ).where(F.col("t_key").isNotNull() & F.col("t_time").isNotNull())

    right = humidity.select(
        F.col(KEY).alias("h_key"),
        F.col(h_col).alias("h_value"),
        F.col(TIME).alias("h_time"),
        F.explode(band_buckets(F.col(TIME), tol, width)).alias("h_bucket"),
        *[F.col(c).alias(f"h_carry_{c}") for c in carry],
    ).where(F.col("h_key").isNotNull() & F.col("h_time").isNotNull())

    band = _interval_literal(tol)
    condition = (
        (F.col("t_key") == F.col("h_key"))
        & (F.col("t_bucket") == F.col("h_bucket"))
        & (F.col("t_time") >= F.col("h_time") - band)
        & (F.col("t_time") <= F.col("h_time") + band)
    )
    if join.hot_keys:
        left, right, condition = _split_hot_keys(temperature, left, right, condition, dict(join.hot_keys))
    return left.join(right, condition, "inner").select(
        F.col("t_key").alias(KEY),
        F.col("t_value").alias(t_col),
        F.col("h_value").alias(h_col),
        F.col("t_time").alias(TIME),
        *[F.col(f"t_carry_{c}").alias(f"{t_col}_{c}") for c in carry],
        *[F.col(f"h_carry_{c}").alias(f"{h_col}_{c}") for c in carry],
    )
