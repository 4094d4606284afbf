"""Sensor and status parameters shared by every job.

One ``SensorSpec`` describes a sensor feed end to end: the field name its
producers write on the wire, the English column name used inside the
library, the alert threshold, the topic it is published to and the text of
its operator alert.  The temperature and humidity feeds differ only in their
spec, so every operator is written once and takes a spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class SensorSpec:
    """Everything that distinguishes one sensor feed from another.

    name           sensor name used in reports and in ``probe_samples.sensor``
    wire_field     measurement field in the JSON payload
    column         measurement column name after decoding
    threshold      a reading alerts when its value is strictly greater
    topic          topic that producers publish this sensor to
    alert_format   ``format_string`` pattern of the alert message;
                   takes the warehouse id and the value
    status_format  ``format_string`` pattern of the value's line in the
                   four-line status message; takes the value as text
    """

    name: str
    wire_field: str
    column: str
    threshold: int
    topic: str
    alert_format: str
    status_format: str

    def with_threshold(self, threshold: int) -> "SensorSpec":
        return replace(self, threshold=threshold)

    def with_topic(self, topic: str) -> "SensorSpec":
        return replace(self, topic=topic)


# Payload field names, thresholds, topic names and message texts of the two
# sensor feeds, as the warehouse sensors and their operators use them
# (Indonesian: gudang = warehouse, suhu = temperature, kelembaban = humidity).
TEMPERATURE = SensorSpec(
    name="temperature",
    wire_field="suhu",
    column="temperature",
    threshold=80,
    topic="sensor-suhu-gudang",
    alert_format="Gudang %s: Suhu %d°C",
    status_format="  - Suhu: %s°C",
)

HUMIDITY = SensorSpec(
    name="humidity",
    wire_field="kelembaban",
    column="humidity",
    threshold=70,
    topic="sensor-kelembaban-gudang",
    alert_format="Gudang %s: Kelembaban %d%%",
    status_format="  - Kelembaban: %s%%",
)

SENSORS = (TEMPERATURE, HUMIDITY)

# Name of the warehouse id field in the JSON payload.
WIRE_WAREHOUSE_FIELD = "gudang_id"
# Name of the event time field in the JSON payload.
WIRE_TIME_FIELD = "timestamp"


@dataclass(frozen=True)
class StatusLabels:
    """Operator-facing text for each status code, in rule order."""

    critical: str
    high_temperature: str
    high_humidity: str
    safe: str

    def as_pairs(self) -> list[tuple[str, str]]:
        return [
            ("critical", self.critical),
            ("high_temperature", self.high_temperature),
            ("high_humidity", self.high_humidity),
            ("safe", self.safe),
        ]


# Status labels shown in the live status messages ("critical warning - high
# danger! goods at risk of damage", "temperature high, humidity normal",
# "humidity high, temperature safe", "safe").
LONG_LABELS = StatusLabels(
    critical="PERINGATAN KRITIS - Bahaya tinggi! Barang berisiko rusak",
    high_temperature="Suhu tinggi, kelembaban normal",
    high_humidity="Kelembaban tinggi, suhu aman",
    safe="Aman",
)

# Status labels used in tabular reports: the critical label without its
# "PERINGATAN KRITIS - " prefix, the others unchanged.
SHORT_LABELS = StatusLabels(
    critical="Bahaya tinggi! Barang berisiko rusak",
    high_temperature="Suhu tinggi, kelembaban normal",
    high_humidity="Kelembaban tinggi, suhu aman",
    safe="Aman",
)


@dataclass(frozen=True)
class JoinSpec:
    """Parameters of the temperature/humidity pairing.

    tolerance_s    readings pair when their event times are at most this
                   many seconds apart, both ends inclusive
    watermark_s    event-time delay that streaming inputs tolerate before
                   a reading is dropped as late
    bucket_s       width of the time buckets used as an extra join key;
                   ``None`` means twice the tolerance
    hot_keys       warehouses known to be busy, each with the number of
                   ways to split it: ``(("GD-0001", 8),)``.  A busy
                   warehouse's temperature readings are spread over that
                   many join keys and its humidity readings copied to each,
                   so one time bucket of it is worked on by that many tasks
                   (and, in a stream, held in that many state keys).
    """

    tolerance_s: float = 10.0
    watermark_s: float = 10.0
    bucket_s: float | None = None
    hot_keys: tuple[tuple[str, int], ...] = ()

    @property
    def tolerance_us(self) -> int:
        return int(round(self.tolerance_s * 1_000_000))

    @property
    def bucket_us(self) -> int:
        if self.bucket_s is not None:
            return max(1, int(round(self.bucket_s * 1_000_000)))
        return max(1, 2 * self.tolerance_us)


DEFAULT_JOIN = JoinSpec()


@dataclass(frozen=True)
class MonitorSpec:
    """All tunable parameters of the three-output monitor.

    ``state_partitions`` is the number of state partitions of the status
    join, fixed when its checkpoint is created; ``None`` takes
    the session's ``spark.sql.shuffle.partitions``.

    ``max_ahead_s`` sets aside readings stamped more than that many seconds after
    their broker received them: they pair with nothing and move no watermark.
    ``None`` keeps them.
    """

    temperature: SensorSpec = TEMPERATURE
    humidity: SensorSpec = HUMIDITY
    join: JoinSpec = DEFAULT_JOIN
    labels: StatusLabels = LONG_LABELS
    state_partitions: int | None = None
    max_ahead_s: float | None = None
    triggers_s: dict[str, float] = field(
        default_factory=lambda: {
            "temperature_alert": 5.0,
            "humidity_alert": 6.0,
            "combined_status": 8.0,
        }
    )
