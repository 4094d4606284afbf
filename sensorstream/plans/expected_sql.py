"""Expected results of the queries, stated as SQL (DuckDB dialect).

Each constant states, independently of Spark, what one batch query returns
over views named after the tables (``temperature_topic``,
``humidity_topic``, ``probe_samples``).  The tests run them in DuckDB and
compare the multisets with the Spark results.  Times come out as
``TIMESTAMPTZ``; the comparison normalizes both sides to UTC.
"""

from __future__ import annotations

_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def _parse_time(raw: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({raw}, '{_TIME_PATTERN}') THEN "
        f"try_cast(CASE WHEN regexp_matches({raw}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {raw} "
        f"ELSE {raw} || 'Z' END AS TIMESTAMPTZ) END"
    )


def _int32_field(json: str, field: str) -> str:
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type({json}, {path}) IN ('BIGINT', 'UBIGINT') AND "
        f"try_cast(json_extract_string({json}, {path}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string({json}, {path}) AS INTEGER) END"
    )


def _decoded(table: str, wire_field: str, column: str) -> str:
    """Decoded records of one topic table, envelope columns kept."""
    return f"""
    SELECT topic, "partition", "offset", value, "timestamp" AS ingest_time,
           json_extract_string(j, '$.gudang_id') AS warehouse_id,
           {_int32_field('j', wire_field)} AS {column},
           json_extract_string(j, '$.timestamp') AS event_time_raw
    FROM (
      SELECT *,
             CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
                  THEN try(decode(value)) END AS j
      FROM {table}
    )"""


def _readings(table: str, wire_field: str, column: str) -> str:
    return f"""
    SELECT topic, "partition", "offset", value, ingest_time, warehouse_id, {column},
           event_time_raw, {_parse_time('event_time_raw')} AS event_time
    FROM ({_decoded(table, wire_field, column)})"""


_TEMPERATURE = _readings("temperature_topic", "suhu", "temperature")
_HUMIDITY = _readings("humidity_topic", "kelembaban", "humidity")

DECODED_TEMPERATURE_SQL = f"""
SELECT warehouse_id, temperature, event_time, ingest_time FROM ({_TEMPERATURE})
"""

DECODED_HUMIDITY_SQL = f"""
SELECT warehouse_id, humidity, event_time, ingest_time FROM ({_HUMIDITY})
"""

EVENT_TIMES_SQL = f"""
SELECT topic, "partition", "offset", event_time_raw, event_time FROM ({_TEMPERATURE})
UNION ALL
SELECT topic, "partition", "offset", event_time_raw, event_time FROM ({_HUMIDITY})
"""

DECODE_FAILURES_SQL = f"""
SELECT topic, "partition", "offset", value,
       warehouse_id IS NULL AS missing_id, temperature IS NULL AS missing_value,
       event_time IS NULL AS missing_time
FROM ({_TEMPERATURE})
WHERE warehouse_id IS NULL OR temperature IS NULL OR event_time IS NULL
UNION ALL
SELECT topic, "partition", "offset", value,
       warehouse_id IS NULL, humidity IS NULL, event_time IS NULL
FROM ({_HUMIDITY})
WHERE warehouse_id IS NULL OR humidity IS NULL OR event_time IS NULL
"""

HIGH_TEMPERATURE_SQL = f"""
SELECT warehouse_id, temperature, event_time, ingest_time FROM ({_TEMPERATURE})
WHERE temperature > 80
"""

HIGH_HUMIDITY_SQL = f"""
SELECT warehouse_id, humidity, event_time, ingest_time FROM ({_HUMIDITY})
WHERE humidity > 70
"""

TEMPERATURE_MESSAGES_SQL = f"""
SELECT warehouse_id, temperature, event_time,
       'Gudang ' || coalesce(warehouse_id, 'None') || ': Suhu ' || CAST(temperature AS VARCHAR) || '°C' AS message
FROM ({_TEMPERATURE}) WHERE temperature > 80
"""

HUMIDITY_MESSAGES_SQL = f"""
SELECT warehouse_id, humidity, event_time,
       'Gudang ' || coalesce(warehouse_id, 'None') || ': Kelembaban ' || CAST(humidity AS VARCHAR) || '%' AS message
FROM ({_HUMIDITY}) WHERE humidity > 70
"""

ALERT_REPORT_SQL = f"""
SELECT 'temperature' AS sensor, warehouse_id, temperature AS value,
       coalesce(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'N/A') AS event_time_text
FROM ({_TEMPERATURE}) WHERE temperature > 80
UNION ALL
SELECT 'humidity', warehouse_id, humidity,
       coalesce(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'N/A')
FROM ({_HUMIDITY}) WHERE humidity > 70
"""

_PAIRS = f"""
SELECT t.warehouse_id, t.temperature, h.humidity, t.event_time
FROM ({_TEMPERATURE}) t
JOIN ({_HUMIDITY}) h
  ON t.warehouse_id = h.warehouse_id
 AND t.event_time >= h.event_time - INTERVAL 10 SECOND
 AND t.event_time <= h.event_time + INTERVAL 10 SECOND
"""

INTERVAL_PAIRS_SQL = _PAIRS

_CODE = """
CASE WHEN temperature > 80 AND humidity > 70 THEN 'critical'
     WHEN temperature > 80 THEN 'high_temperature'
     WHEN humidity > 70 THEN 'high_humidity'
     ELSE 'safe' END"""

COMBINED_STATUS_SQL = f"""
SELECT *,
  CASE status_code
    WHEN 'critical' THEN 'PERINGATAN KRITIS - Bahaya tinggi! Barang berisiko rusak'
    WHEN 'high_temperature' THEN 'Suhu tinggi, kelembaban normal'
    WHEN 'high_humidity' THEN 'Kelembaban tinggi, suhu aman'
    ELSE 'Aman' END AS status
FROM (SELECT *, {_CODE} AS status_code FROM ({_PAIRS}))
"""

STATUS_MESSAGES_SQL = f"""
SELECT warehouse_id, temperature, humidity, event_time,
  'Gudang ' || warehouse_id || ':' || chr(10) ||
  '  - Suhu: ' || coalesce(CAST(temperature AS VARCHAR), 'None') || '°C' || chr(10) ||
  '  - Kelembaban: ' || coalesce(CAST(humidity AS VARCHAR), 'None') || '%' || chr(10) ||
  '  - Status: ' || status AS message
FROM ({COMBINED_STATUS_SQL})
"""

STATUS_REPORT_SQL = f"""
SELECT warehouse_id, temperature, humidity,
  CASE {_CODE}
    WHEN 'critical' THEN 'Bahaya tinggi! Barang berisiko rusak'
    WHEN 'high_temperature' THEN 'Suhu tinggi, kelembaban normal'
    WHEN 'high_humidity' THEN 'Kelembaban tinggi, suhu aman'
    ELSE 'Aman' END AS status
FROM ({_PAIRS})
"""

WIRE_TIMESTAMPS_SQL = """
SELECT sample_id,
  CASE WHEN sampled_at IS NULL THEN NULL
       WHEN epoch_us(sampled_at) % 1000000 = 0
         THEN strftime(sampled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(sampled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END AS wire_time
FROM probe_samples
"""

# Publishing then decoding must give back exactly the samples.
ROUND_TRIP_SQL = """
SELECT sensor, warehouse_id, value, sampled_at AS event_time FROM probe_samples
"""

# A topic read as a stream to its end returns every landed record unchanged.
TOPIC_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM temperature_topic
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM humidity_topic
"""

# The monitor's three outputs when all input arrives in one micro-batch.
MONITOR_OUTPUTS_SQL = f"""
SELECT 'temperature_alert' AS output, warehouse_id, temperature, CAST(NULL AS INTEGER) AS humidity,
       event_time, CAST(NULL AS VARCHAR) AS status_code, CAST(NULL AS VARCHAR) AS status, message
FROM ({TEMPERATURE_MESSAGES_SQL})
UNION ALL
SELECT 'humidity_alert', warehouse_id, NULL, humidity, event_time, NULL, NULL, message
FROM ({HUMIDITY_MESSAGES_SQL})
UNION ALL
SELECT 'combined_status', warehouse_id, temperature, humidity, event_time, status_code, status,
  'Gudang ' || warehouse_id || ':' || chr(10) ||
  '  - Suhu: ' || coalesce(CAST(temperature AS VARCHAR), 'None') || '°C' || chr(10) ||
  '  - Kelembaban: ' || coalesce(CAST(humidity AS VARCHAR), 'None') || '%' || chr(10) ||
  '  - Status: ' || status
FROM ({COMBINED_STATUS_SQL})
"""

# Hourly status counts per warehouse over all matched pairs.
STATUS_BY_HOUR_SQL = f"""
SELECT warehouse_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       count(*) AS pairs,
       count(*) FILTER (WHERE status_code = 'critical') AS critical,
       count(*) FILTER (WHERE status_code = 'high_temperature') AS high_temperature,
       count(*) FILTER (WHERE status_code = 'high_humidity') AS high_humidity,
       count(*) FILTER (WHERE status_code = 'safe') AS safe,
       count(*) FILTER (WHERE status_code = 'critical') / count(*) AS critical_share
FROM ({COMBINED_STATUS_SQL})
GROUP BY 1, 2
"""

# Payloads landed more than once, per topic.
REPEATED_DELIVERIES_SQL = """
WITH landed AS (
  SELECT topic, value, "partition", "offset", "timestamp" FROM temperature_topic
  UNION ALL
  SELECT topic, value, "partition", "offset", "timestamp" FROM humidity_topic
)
SELECT topic, value, count(*) AS records,
       count(DISTINCT ("partition", "offset")) AS positions,
       count(DISTINCT ("partition", "offset")) - 1 AS retries,
       count(*) - count(DISTINCT ("partition", "offset")) AS replays,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM landed
WHERE value IS NOT NULL
GROUP BY topic, value
HAVING count(*) > 1
"""

# Gaps of more than five minutes between consecutive readings of a feed.
SENSOR_SILENCE_SQL = f"""
WITH points AS (
  SELECT 'temperature' AS sensor, warehouse_id, event_time FROM ({_TEMPERATURE})
  WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
  UNION ALL
  SELECT 'humidity', warehouse_id, event_time FROM ({_HUMIDITY})
  WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
), ordered AS (
  SELECT sensor, warehouse_id,
         lag(event_time) OVER (PARTITION BY sensor, warehouse_id ORDER BY event_time) AS gap_start,
         event_time AS gap_end
  FROM points
)
SELECT sensor, warehouse_id, gap_start, gap_end,
       CAST(epoch_us(gap_end) - epoch_us(gap_start) AS DOUBLE) / 1000000 AS gap_seconds
FROM ordered
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 300000000
"""

# Runs of consecutive alerting readings (neighbours at most 60 s apart).
ALERT_EPISODES_SQL = f"""
WITH points AS (
  SELECT 'temperature' AS sensor, warehouse_id, temperature AS value, event_time, temperature > 80 AS alert
  FROM ({_TEMPERATURE})
  WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
  UNION ALL
  SELECT 'humidity', warehouse_id, humidity, event_time, humidity > 70
  FROM ({_HUMIDITY})
  WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL AND humidity IS NOT NULL
), ordered AS (
  SELECT *, lag(event_time) OVER w AS prev_time, lag(alert) OVER w AS prev_alert
  FROM points
  WINDOW w AS (PARTITION BY sensor, warehouse_id ORDER BY event_time, alert DESC, value)
), flagged AS (
  SELECT *,
    CASE WHEN alert AND (prev_time IS NULL OR NOT prev_alert
                         OR epoch_us(event_time) - epoch_us(prev_time) > 60000000) THEN 1 ELSE 0 END AS is_start
  FROM ordered
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY sensor, warehouse_id ORDER BY event_time, alert DESC, value
                                ROWS UNBOUNDED PRECEDING) AS episode
  FROM flagged
)
SELECT sensor, warehouse_id, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS readings, max(value) AS peak_value
FROM numbered
WHERE alert
GROUP BY sensor, warehouse_id, episode
"""

# Readings stamped more than a minute after their broker time.
CLOCK_SKEW_SQL = f"""
SELECT sensor, warehouse_id, value, event_time, ingest_time,
       CAST(epoch_us(event_time) - epoch_us(ingest_time) AS DOUBLE) / 1000000 AS ahead_seconds
FROM (
  SELECT 'temperature' AS sensor, warehouse_id, temperature AS value, event_time, ingest_time FROM ({_TEMPERATURE})
  UNION ALL
  SELECT 'humidity', warehouse_id, humidity, event_time, ingest_time FROM ({_HUMIDITY})
)
WHERE epoch_us(event_time) - epoch_us(ingest_time) > 60000000
"""

# Pairs per warehouse and hour, and how many of them the status stream loses
# because a reading arrived at or before the cutoff of its 8 s micro-batch
# (the watermark of the micro-batch before, 10 s delay, lesser of the inputs
# that have delivered, never moving back).
LATE_PAIRS_SQL = f"""
WITH r AS (
  SELECT 'temperature' AS sensor, warehouse_id, temperature AS value, event_time, ingest_time FROM ({_TEMPERATURE})
  UNION ALL
  SELECT 'humidity', warehouse_id, humidity, event_time, ingest_time FROM ({_HUMIDITY})
), rb AS (
  SELECT *, epoch_us(ingest_time) - ((epoch_us(ingest_time) % 8000000) + 8000000) % 8000000 AS batch FROM r
), pb AS (
  SELECT batch,
         max(CASE WHEN sensor = 'temperature' THEN epoch_us(event_time) END) AS t_max,
         max(CASE WHEN sensor = 'humidity' THEN epoch_us(event_time) END) AS h_max
  FROM rb WHERE event_time IS NOT NULL GROUP BY batch
), seen AS (
  SELECT batch,
         max(t_max) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t_seen,
         max(h_max) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h_seen
  FROM pb
), cand AS (
  SELECT batch,
         CASE WHEN t_seen IS NULL THEN h_seen WHEN h_seen IS NULL THEN t_seen
              ELSE least(t_seen, h_seen) END - 10000000 AS raw
  FROM seen
), marks AS (
  SELECT batch, max(raw) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM cand
), flagged AS (
  SELECT rb.*, coalesce(m.wm IS NOT NULL AND rb.event_time IS NOT NULL AND epoch_us(rb.event_time) <= m.wm, false) AS late
  FROM rb LEFT JOIN marks m USING (batch)
), pairs AS (
  SELECT t.warehouse_id, t.event_time, t.late OR h.late AS lost
  FROM flagged t JOIN flagged h
    ON t.sensor = 'temperature' AND h.sensor = 'humidity'
   AND t.warehouse_id = h.warehouse_id
   AND t.event_time >= h.event_time - INTERVAL 10 SECOND
   AND t.event_time <= h.event_time + INTERVAL 10 SECOND
)
SELECT warehouse_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       count(*) AS pairs, count(*) FILTER (WHERE lost) AS lost_pairs,
       count(*) FILTER (WHERE lost) / count(*) AS lost_share
FROM pairs
GROUP BY 1, 2
"""

# Daily readings, alerts, critical pairs and silent minutes per warehouse
# (UTC days; silence is time inside gaps of more than five minutes between
# consecutive readings of a feed, split at day borders).
WAREHOUSE_DAILY_SQL = f"""
WITH r AS (
  SELECT 'temperature' AS sensor, warehouse_id, temperature AS value, event_time FROM ({_TEMPERATURE})
  UNION ALL
  SELECT 'humidity', warehouse_id, humidity, event_time FROM ({_HUMIDITY})
), per_day AS (
  SELECT warehouse_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) FILTER (WHERE sensor = 'temperature') AS temperature_readings,
         count(*) FILTER (WHERE sensor = 'temperature' AND value > 80) AS temperature_alerts,
         count(*) FILTER (WHERE sensor = 'humidity') AS humidity_readings,
         count(*) FILTER (WHERE sensor = 'humidity' AND value > 70) AS humidity_alerts
  FROM r WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1, 2
), critical AS (
  SELECT warehouse_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS critical_pairs
  FROM ({COMBINED_STATUS_SQL}) WHERE status_code = 'critical' GROUP BY 1, 2
), gaps AS ({SENSOR_SILENCE_SQL}
), gap_days AS (
  SELECT sensor, warehouse_id, gap_start, gap_end,
         unnest(generate_series(CAST(gap_start AT TIME ZONE 'UTC' AS DATE),
                                CAST(gap_end AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY)) AS day_start
  FROM gaps
), quiet AS (
  SELECT warehouse_id, CAST(day_start AS DATE) AS day,
         sum(CASE WHEN sensor = 'temperature' THEN overlap END) / 60000000.0 AS temperature_silent_minutes,
         sum(CASE WHEN sensor = 'humidity' THEN overlap END) / 60000000.0 AS humidity_silent_minutes
  FROM (
    SELECT *, least(epoch_us(gap_end), epoch_us(day_start + INTERVAL 1 DAY))
              - greatest(epoch_us(gap_start), epoch_us(day_start)) AS overlap
    FROM gap_days
  ) WHERE overlap > 0
  GROUP BY 1, 2
)
SELECT coalesce(p.warehouse_id, q.warehouse_id) AS warehouse_id, coalesce(p.day, q.day) AS day,
       coalesce(temperature_readings, 0) AS temperature_readings,
       coalesce(temperature_alerts, 0) AS temperature_alerts,
       coalesce(humidity_readings, 0) AS humidity_readings,
       coalesce(humidity_alerts, 0) AS humidity_alerts,
       coalesce(c.critical_pairs, 0) AS critical_pairs,
       CAST(coalesce(q.temperature_silent_minutes, 0) AS DOUBLE) AS temperature_silent_minutes,
       CAST(coalesce(q.humidity_silent_minutes, 0) AS DOUBLE) AS humidity_silent_minutes
FROM per_day p
LEFT JOIN critical c USING (warehouse_id, day)
FULL OUTER JOIN quiet q ON p.warehouse_id = q.warehouse_id AND p.day = q.day
"""

_READINGS = f"""
SELECT 'temperature' AS sensor, warehouse_id, temperature AS value, event_time, ingest_time, value AS payload
FROM ({_TEMPERATURE})
UNION ALL
SELECT 'humidity', warehouse_id, humidity, event_time, ingest_time, value FROM ({_HUMIDITY})
"""

# Every payload that decodes fully, once.
READING_HISTORY_SQL = f"""
SELECT sensor, warehouse_id, value, event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       min(ingest_time) AS received_at
FROM ({_READINGS})
WHERE warehouse_id IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL
GROUP BY sensor, payload, warehouse_id, value, event_time
"""

# Hourly climate from those readings, without the sensors' fault codes.
CLIMATE_HISTORY_SQL = f"""
SELECT warehouse_id, date_trunc('hour', event_time) AS hour,
       count(*) FILTER (WHERE sensor = 'temperature') AS temperature_readings,
       min(value) FILTER (WHERE sensor = 'temperature') AS temperature_min,
       avg(value) FILTER (WHERE sensor = 'temperature') AS temperature_mean,
       max(value) FILTER (WHERE sensor = 'temperature') AS temperature_max,
       count(*) FILTER (WHERE sensor = 'humidity') AS humidity_readings,
       min(value) FILTER (WHERE sensor = 'humidity') AS humidity_min,
       avg(value) FILTER (WHERE sensor = 'humidity') AS humidity_mean,
       max(value) FILTER (WHERE sensor = 'humidity') AS humidity_max
FROM ({READING_HISTORY_SQL}) WHERE value NOT IN (-127, 999)
GROUP BY 1, 2
"""


def _spelled(name: str) -> str:
    """The field of that name, or else the only one that differs from it in letter case."""
    others = f"list_filter(keys, lambda k: lower(k) = '{name}')"
    return (
        f"CASE WHEN list_contains(keys, '{name}') THEN json_extract(o, '$.{name}') "
        f"WHEN len({others}) = 1 THEN json_extract(o, '$.\"' || {others}[1] || '\"') END"
    )


def _second_reading(sensor: str, table: str, wire_field: str, strict: str, column: str) -> str:
    """Records that do not decode, read again with more forms allowed."""
    return f"""
    SELECT '{sensor}' AS sensor, topic, "partition", "offset",
           coalesce(warehouse_id, i ->> '$', p[1], decode(key)) AS found_id,
           coalesce({column},
                    CASE WHEN json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(m AS DOUBLE) = floor(CAST(m AS DOUBLE))
                         THEN try_cast(CAST(m AS DOUBLE) AS INTEGER)
                         WHEN json_type(m) = 'VARCHAR' AND regexp_full_match(m ->> '$', '-?[0-9]+') THEN try_cast(m ->> '$' AS INTEGER)
                         WHEN regexp_full_match(p[2], '-?[0-9]+') THEN try_cast(p[2] AS INTEGER) END) AS found_value,
           coalesce(event_time, {_parse_time('w')},
                    CASE WHEN regexp_full_match(w, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                         THEN try_strptime(w, '%d/%m/%Y %H:%M:%S') AT TIME ZONE 'UTC'
                         WHEN json_type(t) IN ('BIGINT', 'UBIGINT') AND CAST(t AS HUGEINT) BETWEEN 0 AND 9999999999
                         THEN to_timestamp(CAST(t AS BIGINT)) END) AS found_time
    FROM (
      SELECT *, {_spelled('gudang_id')} AS i, {_spelled(wire_field)} AS m, {_spelled('timestamp')} AS t,
             coalesce(CASE WHEN json_type({_spelled('timestamp')}) = 'VARCHAR' THEN {_spelled('timestamp')} ->> '$' END, p[3]) AS w
      FROM (
        SELECT *, json_keys(o) AS keys FROM (
          SELECT s.*, r.key,
                 CASE json_type(j) WHEN 'OBJECT' THEN CAST(j AS JSON)
                      WHEN 'ARRAY' THEN CASE WHEN json_array_length(j) = 1 AND json_type(j, '$[0]') = 'OBJECT' THEN json_extract(j, '$[0]') END END AS o,
                 CASE WHEN j IS NULL AND len(string_split(text, ',')) = 3 THEN string_split(text, ',') END AS p
          FROM (
            SELECT *, try(decode(value)) AS text, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS j
            FROM ({strict}) WHERE warehouse_id IS NULL OR {column} IS NULL OR event_time IS NULL
          ) s JOIN (SELECT DISTINCT topic, "partition", "offset", key FROM {table}) r USING (topic, "partition", "offset")
        )
      )
    )"""


# Each undecodable record once, with what a second, more lenient reading finds.
QUARANTINE_REPAIR_SQL = f"""
SELECT DISTINCT sensor, topic, "partition", "offset", known AS repaired,
       CASE WHEN known THEN found_id END AS warehouse_id,
       CASE WHEN known THEN found_value END AS value,
       CASE WHEN known THEN found_time END AS event_time
FROM (
  SELECT *, found_id IS NOT NULL AND found_value IS NOT NULL AND found_time IS NOT NULL AS known
  FROM ({_second_reading('temperature', 'temperature_topic', 'suhu', _TEMPERATURE, 'temperature')}
        UNION ALL {_second_reading('humidity', 'humidity_topic', 'kelembaban', _HUMIDITY, 'humidity')})
)
"""

# Each reading that names its probe against the mean of the other probes' readings in that warehouse and hour.
PROBE_COMPARISON_SQL = f"""
WITH named AS (
  SELECT sensor, warehouse_id, value, date_trunc('hour', event_time) AS hour, payload,
         json_extract_string(decode(payload), '$.probe') AS probe
  FROM ({_READINGS})
  WHERE warehouse_id IS NOT NULL AND value NOT IN (-127, 999) AND event_time IS NOT NULL
    AND json_type(decode(payload), '$.probe') = 'VARCHAR'
  GROUP BY ALL
), probes AS (
  SELECT sensor, warehouse_id, hour, probe, count(*) AS n, sum(value) AS total FROM named GROUP BY ALL
), peers AS (
  SELECT a.sensor, a.warehouse_id, a.hour, a.probe, sum(b.total) / sum(b.n) AS mean
  FROM probes a JOIN probes b
    ON a.sensor = b.sensor AND a.warehouse_id = b.warehouse_id AND a.hour = b.hour AND a.probe <> b.probe
  GROUP BY ALL
)
SELECT warehouse_id, sensor, probe, count(*) AS readings, avg(value) AS probe_mean, avg(mean) AS peer_mean
FROM named JOIN peers USING (sensor, warehouse_id, hour, probe)
GROUP BY ALL
"""

# Time in each status per warehouse and UTC day: a value holds until the next
# reading of its sensor, for ten seconds at most.
GOODS_EXPOSURE_SQL = f"""
WITH points AS (
  SELECT sensor, warehouse_id, event_time, max(value) AS value
  FROM ({_READINGS})
  WHERE warehouse_id IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL
  GROUP BY ALL
), held AS (
  SELECT *, epoch_us(event_time) AS since,
         least(epoch_us(event_time) + 10000000,
               epoch_us(lead(event_time) OVER (PARTITION BY sensor, warehouse_id ORDER BY event_time))) AS until
  FROM points
), both_known AS (
  SELECT t.warehouse_id, t.value AS temperature, h.value AS humidity,
         greatest(t.since, h.since) AS since, least(t.until, h.until) AS until
  FROM held t JOIN held h
    ON t.sensor = 'temperature' AND h.sensor = 'humidity' AND t.warehouse_id = h.warehouse_id
   AND t.since < h.until AND h.since < t.until
), days AS (
  SELECT *, unnest([since // 86400000000, (until - 1) // 86400000000]) AS day_number,
         unnest([true, since // 86400000000 <> (until - 1) // 86400000000]) AS counts
  FROM both_known
), timed AS (
  SELECT warehouse_id, day_number, {_CODE} AS status_code,
         least(until, (day_number + 1) * 86400000000) - greatest(since, day_number * 86400000000) AS micros
  FROM days WHERE counts
)
SELECT warehouse_id, CAST(make_timestamp(day_number * 86400000000) AS DATE) AS day,
       coalesce(sum(micros) FILTER (WHERE status_code = 'critical'), 0) / 1000000 AS critical_seconds,
       coalesce(sum(micros) FILTER (WHERE status_code = 'high_temperature'), 0) / 1000000 AS high_temperature_seconds,
       coalesce(sum(micros) FILTER (WHERE status_code = 'high_humidity'), 0) / 1000000 AS high_humidity_seconds,
       coalesce(sum(micros) FILTER (WHERE status_code = 'safe'), 0) / 1000000 AS safe_seconds
FROM timed GROUP BY warehouse_id, day_number
"""

# The latest pair of every warehouse that any record names, and its last broker time.
WAREHOUSE_BOARD_SQL = f"""
WITH heard AS (
  SELECT warehouse_id, max(ingest_time) AS last_received
  FROM ({_READINGS}) WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id
), pairs AS (
  SELECT t.warehouse_id, t.temperature, h.humidity, t.event_time, h.event_time AS humidity_time
  FROM ({_TEMPERATURE}) t JOIN ({_HUMIDITY}) h
    ON t.warehouse_id = h.warehouse_id
   AND t.event_time BETWEEN h.event_time - INTERVAL 10 SECOND AND h.event_time + INTERVAL 10 SECOND
), latest AS (
  SELECT *, {_CODE} AS status_code FROM pairs
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY event_time DESC, humidity_time DESC,
                             temperature DESC NULLS LAST, humidity DESC NULLS LAST) = 1
)
SELECT heard.warehouse_id, temperature, humidity, event_time, humidity_time, status_code,
  CASE status_code
    WHEN 'critical' THEN 'PERINGATAN KRITIS - Bahaya tinggi! Barang berisiko rusak'
    WHEN 'high_temperature' THEN 'Suhu tinggi, kelembaban normal'
    WHEN 'high_humidity' THEN 'Kelembaban tinggi, suhu aman'
    WHEN 'safe' THEN 'Aman' END AS status,
  last_received
FROM heard LEFT JOIN latest USING (warehouse_id)
"""

# Records of the alert topic when all input arrives in one micro-batch.
ALERT_TOPIC_SQL = f"""
SELECT 'peringatan-gudang' AS topic, CAST(NULL AS BLOB) AS key, encode(message) AS value
FROM ({MONITOR_OUTPUTS_SQL})
WHERE output <> 'combined_status' OR status_code = 'critical'
"""

# Times after which a sensor was not heard for over five minutes, by broker time.
SILENCE_ALARMS_SQL = f"""
WITH heard AS (
  SELECT DISTINCT warehouse_id, sensor, ingest_time FROM ({_READINGS}) WHERE warehouse_id IS NOT NULL
), ordered AS (
  SELECT *, lead(ingest_time) OVER (PARTITION BY warehouse_id, sensor ORDER BY ingest_time) AS next_heard FROM heard
)
SELECT warehouse_id, sensor, ingest_time AS last_heard
FROM ordered
WHERE (next_heard IS NULL OR next_heard > ingest_time + INTERVAL 300 SECOND)
  AND ingest_time + INTERVAL 310 SECOND < (SELECT max(ingest_time) FROM ({_READINGS}))
"""

# Statuses without the readings whose clocks run over a minute ahead, and those readings.
GUARDED_STATUS_SQL = f"""
WITH t AS (SELECT * FROM ({_TEMPERATURE})), h AS (SELECT * FROM ({_HUMIDITY})), pairs AS (
  SELECT t.warehouse_id, t.temperature, h.humidity, t.event_time
  FROM t JOIN h
    ON t.warehouse_id = h.warehouse_id
   AND t.event_time BETWEEN h.event_time - INTERVAL 10 SECOND AND h.event_time + INTERVAL 10 SECOND
  WHERE t.event_time <= t.ingest_time + INTERVAL 60 SECOND AND h.event_time <= h.ingest_time + INTERVAL 60 SECOND
)
SELECT 'status' AS output, CAST(NULL AS VARCHAR) AS sensor, warehouse_id, temperature, humidity, event_time,
  CAST(NULL AS TIMESTAMPTZ) AS ingest_time, status_code,
  CASE status_code
    WHEN 'critical' THEN 'PERINGATAN KRITIS - Bahaya tinggi! Barang berisiko rusak'
    WHEN 'high_temperature' THEN 'Suhu tinggi, kelembaban normal'
    WHEN 'high_humidity' THEN 'Kelembaban tinggi, suhu aman'
    ELSE 'Aman' END AS status
FROM (SELECT *, {_CODE} AS status_code FROM pairs)
UNION ALL
SELECT 'clock_ahead', 'temperature', warehouse_id, temperature, NULL, event_time, ingest_time, NULL, NULL
FROM t WHERE event_time > ingest_time + INTERVAL 60 SECOND
UNION ALL
SELECT 'clock_ahead', 'humidity', warehouse_id, NULL, humidity, event_time, ingest_time, NULL, NULL
FROM h WHERE event_time > ingest_time + INTERVAL 60 SECOND
"""
