"""DuckDB SQL stating what several batch jobs return, used by the tests as
an independent check.  Tables are views named after the stored tables
(``readings``, ``message_log``, ``device_messages``, ``offset_commits``).
Timestamps are returned as UTC-naive TIMESTAMP values."""

from __future__ import annotations


def _ts(expr: str) -> str:
    return f"make_timestamp(cast({expr} as bigint) * 1000000)"


_MEASURES_ZERO = """
    coalesce(temperature, 0) as t, coalesce(vibration, 0) as v,
    coalesce(power_consumption_kw, 0) as p, coalesce(defect_count, 0) as d"""


def _metrics(source: str, keys: str = "machine_id, location", where: str = "") -> str:
    return f"""
select {_ts('ws')} as window_start, {_ts('ws + 300')} as window_end, {keys},
       avg(t) as avg_temperature, max(t) as max_temperature,
       avg(v) as avg_vibration, max(v) as max_vibration, avg(p) as avg_power,
       cast(sum(d) as bigint) as total_defects, count(*) as record_count
from (select {keys}, cast("timestamp" as bigint) - ((cast("timestamp" as bigint) % 300) + 300) % 300 as ws,
             {_MEASURES_ZERO}
      from {source} where "timestamp" is not null {where})
group by ws, {keys}"""


WINDOW_METRICS = _metrics("readings")

WINDOW_METRICS_BY_MACHINE = _metrics("readings", keys="machine_id")

FINALIZED_METRICS = f"""
select * from ({WINDOW_METRICS})
where window_end <= {_ts('(select max("timestamp") from readings) - 600')}"""

PENDING_WINDOWS = f"""
select * from ({WINDOW_METRICS})
where window_end > {_ts('(select max("timestamp") from readings) - 600')}"""

EPOCHS_TO_TIMESTAMPS = f"""
select machine_id, temperature, vibration, runtime_hours, status, {_ts('"timestamp"')} as "timestamp",
  location, operator_id, power_consumption_kw, {_ts('last_maintenance_date')} as last_maintenance_date,
  {_ts('maintenance_due_date')} as maintenance_due_date, production_count, error_code,
  error_description, motor_current_amps, ambient_humidity, defect_count, bearing_wear_mm,
  gps_coordinates, energy_cost_estimate, record_id, source_topic,
  {_ts('processing_timestamp')} as processing_timestamp
from readings"""

FILL_DEFAULTS = """
select machine_id, coalesce(temperature, 0.0) as temperature, coalesce(vibration, 0.0) as vibration,
  coalesce(runtime_hours, 0) as runtime_hours, status, "timestamp", location, operator_id,
  coalesce(power_consumption_kw, 0.0) as power_consumption_kw, last_maintenance_date,
  maintenance_due_date, coalesce(production_count, 0) as production_count, error_code,
  error_description, coalesce(motor_current_amps, 0.0) as motor_current_amps,
  coalesce(ambient_humidity, 0) as ambient_humidity, coalesce(defect_count, 0) as defect_count,
  coalesce(bearing_wear_mm, 0.0) as bearing_wear_mm, gps_coordinates,
  coalesce(energy_cost_estimate, 0.0) as energy_cost_estimate, record_id, source_topic,
  processing_timestamp
from readings"""

CLEAN_READINGS = f"""
select machine_id, coalesce(temperature, 0.0) as temperature, coalesce(vibration, 0.0) as vibration,
  coalesce(runtime_hours, 0) as runtime_hours, status, {_ts('"timestamp"')} as event_timestamp,
  location, operator_id, coalesce(power_consumption_kw, 0.0) as power_consumption_kw,
  {_ts('last_maintenance_date')} as last_maintenance_date,
  {_ts('maintenance_due_date')} as maintenance_due_date,
  coalesce(production_count, 0) as production_count, error_code, error_description,
  coalesce(motor_current_amps, 0.0) as motor_current_amps,
  coalesce(ambient_humidity, 0) as ambient_humidity, coalesce(defect_count, 0) as defect_count,
  coalesce(bearing_wear_mm, 0.0) as bearing_wear_mm, gps_coordinates,
  coalesce(energy_cost_estimate, 0.0) as energy_cost_estimate, record_id, source_topic,
  {_ts('processing_timestamp')} as processing_timestamp
from readings"""

_MEASURE_NAMES = (
    "temperature vibration runtime_hours power_consumption_kw production_count "
    "motor_current_amps ambient_humidity defect_count bearing_wear_mm energy_cost_estimate"
).split()
_INT_MEASURES = {"runtime_hours", "production_count", "ambient_humidity", "defect_count"}

NULL_MEASURE_REPORT = "\nunion all\n".join(
    f"select '{m}' as measure, count(*) as rows, count(*) filter (where {m} is null) as nulls, "
    + ("cast(0 as bigint)" if m in _INT_MEASURES else f"count(*) filter (where isnan({m}))")
    + " as nans from readings"
    for m in _MEASURE_NAMES
)

MISSING_EVENT_TIME = """
select machine_id, location, count(*) as rows from readings
where "timestamp" is null group by machine_id, location"""

LATE_ARRIVAL_PROFILE = """
select machine_id, count(*) as rows,
  count(*) filter (where l > 600) as late_rows, count(*) filter (where l < 0) as ahead_rows,
  max(l) as max_lateness_seconds
from (select machine_id, cast(processing_timestamp as bigint) - cast("timestamp" as bigint) as l
      from readings where "timestamp" is not null and processing_timestamp is not null)
group by machine_id"""

REPLAYED_READINGS = """
select record_id, count(*) as rows from readings group by record_id having count(*) >= 2"""

LATE_ROWS_BY_ARRIVAL = f"""
with ps as (select processing_timestamp as p, max("timestamp") as m from readings group by 1),
     wm as (select p, max(m) over (order by p rows between unbounded preceding and 1 preceding) - 600 as w from ps)
select record_id, machine_id, location, {_ts('"timestamp"')} as event_time,
       {_ts('r.processing_timestamp')} as arrival, {_ts('w')} as watermark
from readings r join wm on r.processing_timestamp = wm.p
where "timestamp" is not null and w is not null
  and cast("timestamp" as bigint) - ((cast("timestamp" as bigint) % 300) + 300) % 300 + 300 <= w"""

WINDOW_CLOSE_DELAY = f"""
with r as (select cast("timestamp" as bigint) - ((cast("timestamp" as bigint) % 300) + 300) % 300 as ws,
                  cast("timestamp" as bigint) as t, processing_timestamp as p, machine_id, location
           from readings where "timestamp" is not null),
     w as (select ws, count(distinct (machine_id, location)) as groups from r group by ws),
     c as (select w.ws, w.groups, (select min(p) from r where r.t >= w.ws + 900) as close from w)
select {_ts('ws')} as window_start, {_ts('ws + 300')} as window_end, groups,
       {_ts('close')} as close_time, close - ws - 300 as delay_seconds
from c"""

TOPIC_PARTITIONS = "select distinct topic, \"partition\" from message_log"

END_OFFSETS = """
select topic, "partition", max("offset") + 1 as end_offset from message_log
where topic = 'machine-data' group by topic, "partition\""""

CONSUMER_LAG = """
with latest as (
  select group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) as committed_offset,
         max(committed_at) as committed_at
  from offset_commits group by all),
ends as (select topic, "partition", max("offset") + 1 as end_offset from message_log group by all)
select l.group_id, l.topic, l."partition", l.committed_offset,
       cast(l.committed_at as timestamp) as committed_at, e.end_offset,
       e.end_offset - l.committed_offset as lag
from latest l left join ends e on l.topic = e.topic and l."partition" = e."partition\""""

LOG_PARTITION_PROFILE = """
select topic, "partition", count(*) as records, min("offset") as first_offset, max("offset") as last_offset,
  max("offset") - min("offset") + 1 - count(*) as gaps,
  cast(min("timestamp") as timestamp) as first_time, cast(max("timestamp") as timestamp) as last_time,
  count(*) filter (where value is null) as null_values,
  count(*) filter (where octet_length(value) = 0) as empty_values,
  count(*) filter (where key is not null) as keyed,
  cast(coalesce(sum(octet_length(value)), 0) as bigint) as value_bytes
from message_log group by topic, "partition\""""

LOG_ARRIVAL_RATE = """
select topic, cast(date_trunc('minute', cast("timestamp" as timestamp)) as timestamp) as minute,
  count(*) as records, count(distinct "partition") as partitions,
  cast(coalesce(sum(octet_length(value)), 0) as bigint) as value_bytes
from message_log group by all"""

COMMIT_REGRESSIONS = """
select * from (
  select group_id, topic, "partition", cast(committed_at as timestamp) as committed_at, committed_offset,
    (select max(c2.committed_offset) from offset_commits c2
     where c2.group_id = c.group_id and c2.topic = c.topic and c2."partition" = c."partition"
       and c2.committed_at < c.committed_at) as previous_max
  from offset_commits c)
where committed_offset < previous_max"""

SAMPLE_UNREAD_MESSAGES = """
with starts as (
  select "partition", arg_max(committed_offset, (committed_at, committed_offset)) as s
  from offset_commits where group_id = 'topic-monitor' and topic = 'machine-data' group by 1)
select m.key, m.value, m.topic, m."partition", m."offset", cast(m."timestamp" as timestamp) as "timestamp",
       m.timestampType
from message_log m join starts using ("partition")
where m.topic = 'machine-data' and m."offset" >= starts.s
order by m."partition", m."offset" limit 30"""

FILTER_TOPICS = """
select topic, payload, qos, dup, retain, packet_id, cast(received_at as timestamp) as received_at
from device_messages where topic = 'machine' or starts_with(topic, 'machine/')"""

DUPLICATE_DELIVERIES = """
select topic, payload, count(*) as deliveries, count(*) filter (where dup) as flagged,
  cast(min(received_at) as timestamp) as first_received, cast(max(received_at) as timestamp) as last_received
from device_messages group by topic, payload having count(*) >= 2"""

# Unicode white space for the key normal form: ASCII white space, vertical tab,
# next line, no-break space, ogham space, the en quad to hair spaces, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
_SPACES = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

KEY_SPELLING_VARIANTS = f"""
with v as (
  select 'machine_id' as "column", machine_id as spelling from readings where machine_id is not null
  union all
  select 'location' as "column", location as spelling from readings where location is not null),
c as (select "column", spelling, count(*) as rows from v group by all),
n as (select *, lower(trim(regexp_replace(spelling, '{_SPACES}', ' ', 'g'))) as normal from c)
select "column", normal, spelling, rows from n
where ("column", normal) in (select "column", normal from n group by all having count(*) >= 2)"""

_READING_FIELDS = """machine_id, temperature, vibration, runtime_hours, status, "timestamp", location,
  operator_id, power_consumption_kw, last_maintenance_date, maintenance_due_date, production_count,
  error_code, error_description, motor_current_amps, ambient_humidity, defect_count, bearing_wear_mm"""

DEDUPLICATED_READINGS = f"""
select {_READING_FIELDS}, gps_coordinates, energy_cost_estimate, record_id, source_topic, processing_timestamp
from readings
qualify row_number() over (
  partition by {_READING_FIELDS}, energy_cost_estimate, source_topic,
    gps_coordinates is null, list_sort(map_entries(gps_coordinates))
  order by processing_timestamp, record_id) = 1"""

MACHINE_STATUS_EPISODES = f"""
with r as (
  select machine_id, status, "timestamp" as t,
    row_number() over (partition by machine_id order by "timestamp", processing_timestamp nulls first, record_id) as i
  from readings where machine_id is not null and "timestamp" is not null),
b as (
  select *, lead(t) over w as following,
    case when i > 1 and (status is distinct from lag(status) over w or t - lag(t) over w > 600) then 1 else 0 end as breaks
  from r window w as (partition by machine_id order by i)),
e as (select *, sum(breaks) over (partition by machine_id order by i) as episode from b)
select machine_id, any_value(status) as status, {_ts('min(t)')} as started_at, {_ts('max(t)')} as ended_at,
  count(*) as readings, arg_max_null(following, i) - max(t) as gap_seconds
from e group by machine_id, episode"""

READING_ANOMALIES = f"""
with v as (
  unpivot (select record_id, machine_id, location, "timestamp" as t, temperature, vibration, power_consumption_kw
           from readings where machine_id is not null and "timestamp" is not null)
  on temperature, vibration, power_consumption_kw into name measure value value),
f as (select * from v where isfinite(value)),
b as (
  select *, avg(value) over w as mean, 3 * stddev_samp(value) over w as reach, count(*) over w as n
  from f window w as (partition by machine_id, measure order by t range between 3600 preceding and 1 preceding))
select record_id, machine_id, location, {_ts('t')} as event_time, measure, value, mean as baseline_mean,
  mean + sign(value - mean) * reach as breached_limit, n as baseline_count
from b where n >= 10 and abs(value - mean) > reach + 0.000001"""

MACHINE_CURRENT_STATE = f"""
select * from ({CLEAN_READINGS})
where machine_id is not null and event_timestamp is not null
qualify row_number() over (
  partition by machine_id
  order by event_timestamp desc, processing_timestamp desc nulls last, record_id desc nulls last) = 1"""

MACHINE_OUTPUT_HOURLY = f"""
with r as (
  select machine_id, "timestamp" as t, processing_timestamp as p, record_id as i, production_count as c, runtime_hours as h
  from ({DEDUPLICATED_READINGS}) where machine_id is not null and "timestamp" is not null),
units as (
  select machine_id, t, p, i, c - lag(c) over w as step, c from r where c is not null
  window w as (partition by machine_id order by t, p, i)),
hours as (
  select machine_id, t, p, i, h - lag(h) over w as step, h from r where h is not null
  window w as (partition by machine_id order by t, p, i)),
steps as (
  select machine_id, t, 1 as n, 0 as u, 0 as h from r
  union all select machine_id, t, 0, coalesce(case when step < 0 then c else step end, 0), 0 from units
  union all select machine_id, t, 0, 0, coalesce(case when step < 0 then h else step end, 0) from hours)
select machine_id, {_ts('t // 3600 * 3600')} as hour, sum(n) as readings, sum(u) as units_produced, sum(h) as hours_run
from steps group by all"""

MACHINE_ENERGY_HOURLY = f"""
with r as (
  select machine_id, cast("timestamp" as bigint) as t, power_consumption_kw as kw,
    lead(cast("timestamp" as bigint)) over (partition by machine_id order by "timestamp", processing_timestamp, record_id) as following
  from readings where machine_id is not null and "timestamp" is not null and isfinite(power_consumption_kw)),
held as (select machine_id, kw, t, least(coalesce(following, t + 600), t + 600) as until from r),
parts as (select *, unnest(range(t // 3600, (until - 1) // 3600 + 1)) as h from held where until > t)
select machine_id, {_ts('h * 3600')} as hour,
  sum(kw * (least(until, (h + 1) * 3600) - greatest(t, h * 3600))) / 3600 as energy_kwh,
  sum(least(until, (h + 1) * 3600) - greatest(t, h * 3600)) as covered_seconds
from parts group by machine_id, h"""

CONSUMER_DELAY = """
with c as (select row_number() over () as row, * from offset_commits)
select any_value(group_id), any_value(c.topic), any_value(c.partition), any_value(committed_at), any_value(committed_offset),
  min(l."timestamp") filter (l."offset" >= committed_offset and l."timestamp" <= committed_at) as oldest_unread_at,
  case when count(l.topic) > 0 then coalesce(
    epoch_us(any_value(committed_at)) - epoch_us(min(l."timestamp") filter (l."offset" >= committed_offset and l."timestamp" <= committed_at)), 0) / 1e6
  end as delay_seconds
from c left join message_log l on l.topic = c.topic and l.partition = c.partition group by row"""

BY_QUERY: dict[str, str] = {
    "machine_output_hourly": MACHINE_OUTPUT_HOURLY,
    "machine_energy_hourly": MACHINE_ENERGY_HOURLY,
    "consumer_delay": CONSUMER_DELAY,
    "key_spelling_variants": KEY_SPELLING_VARIANTS,
    "deduplicated_readings": DEDUPLICATED_READINGS,
    "machine_status_episodes": MACHINE_STATUS_EPISODES,
    "reading_anomalies": READING_ANOMALIES,
    "window_metrics": WINDOW_METRICS,
    "window_metrics_by_machine": WINDOW_METRICS_BY_MACHINE,
    "finalized_metrics": FINALIZED_METRICS,
    "pending_windows": PENDING_WINDOWS,
    "epochs_to_timestamps": EPOCHS_TO_TIMESTAMPS,
    "fill_defaults": FILL_DEFAULTS,
    "clean_readings": CLEAN_READINGS,
    "null_measure_report": NULL_MEASURE_REPORT,
    "missing_event_time": MISSING_EVENT_TIME,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "replayed_readings": REPLAYED_READINGS,
    "late_rows_by_arrival": LATE_ROWS_BY_ARRIVAL,
    "window_close_delay": WINDOW_CLOSE_DELAY,
    "topic_partitions": TOPIC_PARTITIONS,
    "end_offsets": END_OFFSETS,
    "consumer_lag": CONSUMER_LAG,
    "log_partition_profile": LOG_PARTITION_PROFILE,
    "log_arrival_rate": LOG_ARRIVAL_RATE,
    "commit_regressions": COMMIT_REGRESSIONS,
    "sample_unread_messages": SAMPLE_UNREAD_MESSAGES,
    "filter_topics": FILTER_TOPICS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
}
