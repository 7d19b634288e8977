"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each constant is a complete query over the input tables registered as views
under their own names (``raw_incidents``, ``raw_requests``, ``outcomes``,
``model_weights``, ...).  They restate the rules independently of the Spark
operators and serve as their tests.  Calendar fields come from epoch
microseconds, so results do not depend on the connection's time zone.
"""

from __future__ import annotations

_STORE = """
store AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (reported_by),
           row_number() OVER (PARTITION BY incident_id ORDER BY ingested_at DESC) AS rn
    FROM raw_incidents WHERE incident_id IS NOT NULL)
  WHERE rn = 1)"""

_CLEAN = (
    _STORE
    + """,
clean AS (
  SELECT incident_id, event_type,
    CASE WHEN event_cause IS NULL THEN 'others'
         WHEN lower(regexp_replace(event_cause, '^\\s+|\\s+$', '', 'g')) = 'debris' THEN 'debris'
         ELSE regexp_replace(event_cause, '^\\s+|\\s+$', '', 'g') END AS cause,
    CASE WHEN corridor IS NULL OR corridor = '' THEN 'Non-corridor' ELSE corridor END AS corridor,
    zone, junction, police_station, address, priority,
    coalesce(priority = 'High', false) AS is_high,
    coalesce(requires_road_closure, false) AS closure,
    CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude = 0 THEN NULL ELSE latitude END AS latitude,
    CASE WHEN longitude IS NULL OR isnan(longitude) OR longitude = 0 THEN NULL ELSE longitude END AS longitude,
    start_datetime AS start_ts,
    coalesce(closed_datetime, resolved_datetime, modified_datetime) AS end_ts,
    (epoch_us(coalesce(closed_datetime, resolved_datetime, modified_datetime)) - epoch_us(start_datetime)) / 3600000000.0
      AS duration_hr,
    CAST(CAST(floor(epoch_us(start_datetime) / 3600000000) AS BIGINT) % 24 AS INTEGER) AS hour,
    CAST((CAST(floor(epoch_us(start_datetime) / 86400000000) AS BIGINT) + 3) % 7 AS INTEGER) AS weekday,
    strftime(DATE '1970-01-01' + CAST(floor(epoch_us(start_datetime) / 86400000000) AS INTEGER), '%Y-%m') AS month
  FROM store),
cleaned AS (
  SELECT *, coalesce(duration_hr BETWEEN 0 AND 48, false) AS duration_ok FROM clean)"""
)


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts)


_LABEL = """
  CASE {c}
    WHEN 'others' THEN 'Other' WHEN 'pot_holes' THEN 'Pothole' WHEN 'water_logging' THEN 'Water-logging'
    WHEN 'vip_movement' THEN 'VIP Movement' WHEN 'test_demo' THEN 'Test / Demo'
    ELSE list_aggr(list_transform(range(1, length(replace({c}, '_', ' ')) + 1),
        lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(replace({c}, '_', ' '), i - 1, 1), '^\\p{{L}}$')
                  THEN upper(substr(replace({c}, '_', ' '), i, 1))
                  ELSE lower(substr(replace({c}, '_', ' '), i, 1)) END), 'string_agg', '') END"""


def label_sql(column: str) -> str:
    return _LABEL.format(c=column)


_HOUR_SHARES = """
hour_counts AS (SELECT cause, hour, count(*) AS c FROM cleaned WHERE hour IS NOT NULL GROUP BY ALL),
cause_totals AS (SELECT cause, count(*) AS n, count(start_ts) AS with_start FROM cleaned GROUP BY ALL),
hour_shares AS (
  SELECT t.cause, h.hour::INTEGER AS hour,
         round_even(coalesce(c.c, 0) / greatest(t.with_start, 1), 4) AS share
  FROM cause_totals t CROSS JOIN range(24) h(hour)
  LEFT JOIN hour_counts c ON c.cause = t.cause AND c.hour = h.hour),
peaks AS (
  SELECT cause, hour AS peak_hour FROM (
    SELECT cause, hour, row_number() OVER (PARTITION BY cause ORDER BY share DESC, hour) AS r FROM hour_shares)
  WHERE r = 1)"""

_CAUSE_PROFILE = """
quant AS (
  SELECT cause, quantile_cont(duration_hr, 0.5) AS med, quantile_cont(duration_hr, 0.75) AS p75
  FROM cleaned WHERE duration_ok GROUP BY ALL),
cause_profile AS (
  SELECT c.cause, {label} AS label, count(*) AS n,
    round_even(100 * (count_if(is_high) / count(*)), 1) AS pct_high_priority,
    round_even(100 * (count_if(closure) / count(*)), 1) AS pct_road_closure,
    coalesce(round_even(any_value(q.med), 2), 1.0) AS median_duration_hr,
    coalesce(round_even(any_value(q.p75), 2), 1.5) AS p75_duration_hr,
    2 * count_if(event_type = 'planned') > count(*) AS is_planned,
    coalesce(any_value(p.peak_hour), 0)::INTEGER AS peak_hour
  FROM cleaned c LEFT JOIN quant q ON q.cause = c.cause LEFT JOIN peaks p ON p.cause = c.cause
  GROUP BY c.cause)""".replace("{label}", label_sql("c.cause"))

_CORRIDOR_PROFILE = """
zone_counts AS (SELECT corridor, zone, count(*) AS zc FROM cleaned WHERE zone IS NOT NULL GROUP BY ALL),
modal AS (SELECT corridor, arg_min(zone, (-zc, zone)) AS zone FROM zone_counts GROUP BY ALL),
corridor_base AS (
  SELECT corridor, count(*) AS n, count_if(is_high) AS high,
         avg(latitude::DECIMAL(28, 12)) AS lat, avg(longitude::DECIMAL(28, 12)) AS lon
  FROM cleaned GROUP BY ALL),
corridor_profile AS (
  SELECT b.corridor, b.n, coalesce(m.zone, 'Unzoned') AS zone,
    round_even(b.lat::DOUBLE, 5) AS lat, round_even(b.lon::DOUBLE, 5) AS lon,
    round_even(100 * (b.high / b.n), 1) AS pct_high_priority,
    round_even(b.n / max(b.n) OVER (), 4) AS density_norm
  FROM corridor_base b LEFT JOIN modal m USING (corridor))"""

_SPAN = """
span AS (
  SELECT CAST(floor((max(epoch_us(start_ts)) - min(epoch_us(start_ts))) / 86400000000) AS BIGINT) AS days FROM cleaned)"""

_HOTSPOTS = """
pairs AS (SELECT corridor, cause, count(*) AS n FROM cleaned GROUP BY ALL),
hot AS (
  SELECT p.corridor, p.cause, p.n, p.n / (SELECT CASE WHEN days IS NULL THEN 1.0 ELSE greatest(days / 7, 1.0) END FROM span) AS rate
  FROM pairs p WHERE p.corridor <> 'Non-corridor' AND p.n >= 15),
hotspots AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY rate DESC, corridor, cause)::INTEGER AS rank, h.corridor, h.cause, h.n,
           round_even(h.rate, 3) AS rate_per_week, cp.peak_hour, cp.is_planned
    FROM hot h LEFT JOIN cause_profile cp USING (cause))
  WHERE rank <= 80)"""

_GRID = """
grid_all AS (
  SELECT round_even(latitude * 1000, 0) / 1000 AS lat, round_even(longitude * 1000, 0) / 1000 AS lon, cause, corridor, count(*) AS n
  FROM cleaned WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, lat, lon, cause, corridor)::INTEGER AS rank, * FROM grid_all)
  WHERE rank <= 4000)"""


def _points(name_col: str, where: str, k: int) -> str:
    return f"""
points AS (
  SELECT corridor, {name_col} AS name, count(*) AS n,
         round_even(avg(latitude::DECIMAL(28, 12))::DOUBLE, 5) AS lat,
         round_even(avg(longitude::DECIMAL(28, 12))::DOUBLE, 5) AS lon
  FROM cleaned WHERE {where} GROUP BY ALL HAVING count(latitude) > 0)
SELECT corridor, rank, name, lat, lon, n FROM (
  SELECT *, row_number() OVER (PARTITION BY corridor ORDER BY n DESC, name)::INTEGER AS rank FROM points)
WHERE rank <= {k}"""


UPSERT_INCIDENT_STORE = _with(_STORE) + "\nSELECT * FROM store"

CLEAN_INCIDENTS = _with(_CLEAN) + """
SELECT incident_id, event_type, cause, corridor, zone, junction, police_station, address, priority, is_high, closure,
       latitude, longitude, start_ts, end_ts, duration_hr, duration_ok, hour, weekday, month
FROM cleaned"""

CAUSE_LABELS = _with(_CLEAN) + f"\nSELECT DISTINCT cause, {label_sql('cause')} AS label FROM cleaned"

HEADLINE_KPIS = _with(_CLEAN) + """
SELECT count(*) AS total_events,
  count_if(event_type = 'planned') AS planned_events,
  count_if(event_type = 'unplanned') AS unplanned_events,
  round_even(100 * (count_if(is_high) / count(*)), 1) AS pct_high_priority,
  round_even(100 * (count_if(closure) / count(*)), 1) AS pct_road_closure,
  round_even((SELECT quantile_cont(duration_hr, 0.5) FROM cleaned WHERE duration_ok), 2) AS median_resolution_hr,
  count(DISTINCT corridor) FILTER (WHERE corridor <> 'Non-corridor') AS tracked_corridors,
  DATE '1970-01-01' + CAST(floor(min(epoch_us(start_ts)) / 86400000000) AS INTEGER) AS date_min,
  DATE '1970-01-01' + CAST(floor(max(epoch_us(start_ts)) / 86400000000) AS INTEGER) AS date_max
FROM cleaned"""

CAUSE_HOUR_SHARES = _with(_CLEAN, _HOUR_SHARES) + """
SELECT s.cause, s.hour, s.share, s.hour = p.peak_hour AS is_peak FROM hour_shares s JOIN peaks p USING (cause)"""

CAUSE_WEEKDAY_SHARES = _with(_CLEAN) + """,
wd AS (SELECT cause, weekday, count(*) AS c FROM cleaned WHERE weekday IS NOT NULL GROUP BY ALL),
totals AS (SELECT cause, count(start_ts) AS with_start FROM cleaned GROUP BY ALL)
SELECT t.cause, d.weekday::INTEGER AS weekday, round_even(coalesce(w.c, 0) / greatest(t.with_start, 1), 4) AS share
FROM totals t CROSS JOIN range(7) d(weekday) LEFT JOIN wd w ON w.cause = t.cause AND w.weekday = d.weekday"""

CAUSE_PROFILE = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE) + "\nSELECT * FROM cause_profile"

CORRIDOR_PROFILE = _with(_CLEAN, _CORRIDOR_PROFILE) + "\nSELECT * FROM corridor_profile"

CORRIDOR_PAIR_COUNTS = _with(_CLEAN) + "\nSELECT corridor, cause, count(*) AS n FROM cleaned GROUP BY ALL"

ZONE_CORRIDORS = _with(_CLEAN, _CORRIDOR_PROFILE) + "\nSELECT zone, list_sort(list(corridor)) AS corridors FROM corridor_profile GROUP BY zone"

OBSERVATION_SPAN = _with(_CLEAN, _SPAN) + """
SELECT days, CASE WHEN days IS NULL THEN 1.0 ELSE round_even(greatest(days / 7, 1.0), 2) END AS weeks FROM span"""

HOTSPOT_RATES = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _SPAN, _HOTSPOTS) + "\nSELECT * FROM hotspots"

HEAT_GRID = _with(_CLEAN, _GRID) + "\nSELECT rank, lat, lon, cause, corridor, n FROM grid"

HEAT_CAUSE_TOTALS = _with(_CLEAN, _GRID) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sum(n) DESC, cause)::INTEGER AS rank, cause, sum(n)::BIGINT AS n FROM grid GROUP BY cause)
WHERE rank <= 8"""

CORRIDOR_HEAT = _with(_CLEAN, _GRID, _CORRIDOR_PROFILE) + """
SELECT g.lat, g.lon, g.cause, g.corridor, g.n, least(3 + 1.4 * sqrt(g.n), 16) AS weight,
       p.lat AS centroid_lat, p.lon AS centroid_lon
FROM grid g LEFT JOIN corridor_profile p USING (corridor)"""

MONTHLY_TREND = _with(_CLEAN) + """
SELECT month, row_number() OVER (ORDER BY month)::INTEGER AS rank,
       count_if(event_type = 'planned') AS planned, count_if(event_type = 'unplanned') AS unplanned
FROM cleaned WHERE month IS NOT NULL AND event_type IS NOT NULL GROUP BY month"""

HOUR_HISTOGRAM = _with(_CLEAN) + """
SELECT h.hour::INTEGER AS hour, count(c.hour) AS n
FROM range(24) h(hour) LEFT JOIN cleaned c ON c.hour = h.hour GROUP BY h.hour"""

SELECTABLE_CAUSES = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE) + """
SELECT row_number() OVER (ORDER BY is_planned DESC, n DESC, cause)::INTEGER AS rank, cause, label, n, is_planned
FROM cause_profile WHERE n >= 10"""

CORRIDOR_TOP_CAUSES = _with(_CLEAN) + """
SELECT corridor, rank, cause, n FROM (
  SELECT corridor, cause, count(*) AS n,
         row_number() OVER (PARTITION BY corridor ORDER BY count(*) DESC, cause)::INTEGER AS rank
  FROM cleaned GROUP BY corridor, cause)
WHERE rank <= 3"""

JUNCTION_POINTS = _with(_CLEAN) + "," + _points("junction", "junction IS NOT NULL AND NOT regexp_matches(junction, '^\\s*$')", 6)

STATION_POINTS = _with(_CLEAN) + "," + _points("police_station", "police_station IS NOT NULL", 4)

TOP_CORRIDORS = _with(_CLEAN) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, corridor)::INTEGER AS rank, corridor, count(*) AS n
  FROM cleaned WHERE corridor <> 'Non-corridor' GROUP BY corridor)
WHERE rank <= 10"""

TOP_CAUSES = _with(_CLEAN) + f"""
SELECT rank, cause, {label_sql('cause')} AS label, n FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, cause)::INTEGER AS rank, cause, count(*) AS n FROM cleaned GROUP BY cause)
WHERE rank <= 10"""

CORRIDOR_RANKING = _with(_CLEAN, _CORRIDOR_PROFILE) + """
SELECT row_number() OVER (ORDER BY n DESC, corridor)::INTEGER AS rank, corridor, n, zone, density_norm FROM corridor_profile"""

DIVERSIONS = _with(_CLEAN, _CORRIDOR_PROFILE) + """,
corridors AS (SELECT corridor, zone, density_norm FROM corridor_profile
              UNION ALL SELECT NULL, 'Unzoned', 0.0),
candidates AS (
  SELECT c.corridor, c.zone, c.density_norm AS d, arg_min(o.corridor, (o.density_norm, o.corridor)) AS alt,
         arg_min(o.density_norm, (o.density_norm, o.corridor)) AS alt_d
  FROM corridors c LEFT JOIN corridor_profile o ON o.zone = c.zone AND (c.corridor IS NULL OR o.corridor <> c.corridor)
  GROUP BY c.corridor, c.zone, c.density_norm)
SELECT corridor, zone, alt AS diversion_corridor,
       CASE WHEN alt IS NOT NULL AND d > 0 THEN CAST(floor(100 * (d - alt_d) / d + 0.5) AS INTEGER) END AS reduction_pct
FROM candidates"""

_FEATURES = """
cause_n AS (SELECT cause, count(*) AS n FROM cleaned GROUP BY ALL),
features AS (
  SELECT c.incident_id, CASE WHEN k.n < 10 THEN 'others' ELSE c.cause END AS cause, c.corridor,
    CASE WHEN c.hour IS NULL OR c.hour < 4 THEN 'late_night' WHEN c.hour < 8 THEN 'early_morning'
         WHEN c.hour < 12 THEN 'morning' WHEN c.hour < 16 THEN 'midday' WHEN c.hour < 20 THEN 'evening_peak'
         ELSE 'night_peak' END AS hour_bin,
    coalesce(c.event_type, 'unplanned') AS event_type,
    CASE WHEN c.closure THEN 1 ELSE 0 END AS closure,
    CASE WHEN c.duration_hr BETWEEN 0.02 AND 48 THEN ln(1 + c.duration_hr) END AS log_duration,
    c.is_high
  FROM cleaned c JOIN cause_n k USING (cause))"""

MODEL_FEATURES = _with(_CLEAN, _FEATURES) + """
SELECT incident_id, cause, corridor, hour_bin, event_type, closure, log_duration FROM features"""

CLASS_WEIGHTS = _with(_CLEAN, _FEATURES) + """
SELECT closure AS label, count(*) AS n, sum(count(*)) OVER () / (2 * count(*)) AS weight,
       round_even(sum(count(*)) FILTER (WHERE closure = 1) OVER () / sum(count(*)) OVER (), 4) AS base_rate
FROM features GROUP BY closure"""

LEAKAGE_AUDIT = _with(_CLEAN, _FEATURES) + """,
stacked AS (
  SELECT 'cause' AS feature, cause AS level, is_high FROM features
  UNION ALL SELECT 'corridor', corridor, is_high FROM features
  UNION ALL SELECT 'hour_bin', hour_bin, is_high FROM features
  UNION ALL SELECT 'event_type', event_type, is_high FROM features)
SELECT feature, level, count(*) AS n, round_even(count_if(is_high) / count(*), 4) AS high_rate,
       round_even(greatest(count_if(is_high) / count(*), 1 - count_if(is_high) / count(*)), 4) AS majority_share
FROM stacked GROUP BY feature, level"""

FEATURE_VOCABULARY = _with(_CLEAN, _FEATURES) + """,
stacked AS (
  SELECT m.model, f.feature, f.category FROM (
    SELECT 'cause' AS feature, cause AS category, log_duration FROM features
    UNION ALL SELECT 'corridor', corridor, log_duration FROM features
    UNION ALL SELECT 'hour_bin', hour_bin, log_duration FROM features
    UNION ALL SELECT 'event_type', event_type, log_duration FROM features) f
  JOIN (SELECT 'closure' AS model UNION ALL SELECT 'duration') m
    ON m.model = 'closure' OR f.log_duration IS NOT NULL
  GROUP BY ALL)
SELECT model, feature, category,
       (row_number() OVER (PARTITION BY model, feature ORDER BY category) - 1)::INTEGER AS position
FROM stacked
UNION ALL SELECT 'duration', 'closure', NULL, 0"""

_REQUESTS = """
known AS (SELECT cause, is_planned FROM cause_profile),
normalized AS (
  SELECT r.request_id, r.cause, r.corridor,
    CASE WHEN r.time IS NULL THEN 18
         ELSE TRY_CAST(nullif(regexp_extract(regexp_replace(r.time, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)', 1), '') AS INTEGER)
    END AS hour,
    CASE WHEN coalesce(k.is_planned, false) THEN
      CASE r.size WHEN 'Small' THEN 0.7 WHEN 'Medium' THEN 1.0 WHEN 'Large' THEN 1.4 WHEN 'Mega' THEN 1.8 ELSE 1.0 END
      ELSE 1.0 END AS scale,
    coalesce(r.requires_closure, false) AS requires_closure,
    CASE WHEN k.cause IS NULL THEN 'unknown_cause' ELSE 'ok' END AS status,
    k.is_planned
  FROM raw_requests r LEFT JOIN known k USING (cause))"""

NORMALIZE_REQUESTS = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _REQUESTS) + """
SELECT request_id, cause, corridor, hour, scale, requires_closure, status FROM normalized"""

_WEIGHTS = """
w AS (SELECT model, feature, category, value FROM model_weights),
scalars AS (SELECT model, feature, value FROM model_weights WHERE category IS NULL)"""


def _linear(model: str, table: str, cause: str, corridor: str, hour_bin: str, event_type: str) -> str:
    return f"""(
    coalesce((SELECT value FROM scalars WHERE model = '{model}' AND feature = 'intercept'), 0)
    + coalesce((SELECT value FROM w WHERE model = '{model}' AND feature = 'cause' AND category = {table}.{cause}), 0)
    + coalesce((SELECT value FROM w WHERE model = '{model}' AND feature = 'corridor' AND category = {table}.{corridor}), 0)
    + coalesce((SELECT value FROM w WHERE model = '{model}' AND feature = 'hour_bin' AND category = {hour_bin}), 0)
    + coalesce((SELECT value FROM w WHERE model = '{model}' AND feature = 'event_type' AND category = {event_type}), 0))"""


_BIN = """CASE WHEN {h} IS NULL OR {h} < 0 OR {h} > 23 OR {h} < 4 THEN 'late_night' WHEN {h} < 8 THEN 'early_morning'
  WHEN {h} < 12 THEN 'morning' WHEN {h} < 16 THEN 'midday' WHEN {h} < 20 THEN 'evening_peak' ELSE 'night_peak' END"""

PREDICT_REQUESTS = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _REQUESTS, _WEIGHTS) + """,
scored AS (
  SELECT n.request_id,
    """ + _linear("closure", "n", "cause", "corridor", _BIN.format(h="n.hour"),
                  "CASE WHEN n.is_planned THEN 'planned' ELSE 'unplanned' END") + """ AS z_closure,
    """ + _linear("duration", "n", "cause", "corridor", _BIN.format(h="n.hour"),
                  "CASE WHEN n.is_planned THEN 'planned' ELSE 'unplanned' END") + """
      + CASE WHEN n.requires_closure THEN coalesce((SELECT value FROM scalars WHERE model = 'duration' AND feature = 'closure'), 0) ELSE 0 END
      AS z_duration,
    coalesce(nullif((SELECT value FROM scalars WHERE model = 'duration' AND feature = 'residual_std'), 0), 0.5) AS sd
  FROM normalized n WHERE n.status = 'ok')
SELECT request_id, z_closure, 1 / (1 + exp(-z_closure)) AS closure_prob, z_duration,
       exp(z_duration) - 1 AS hours, exp(z_duration - sd) - 1 AS low_hours, exp(z_duration + sd) - 1 AS high_hours
FROM scored"""

CLOSURE_SUPPORT = PREDICT_REQUESTS.replace(
    "\nSELECT request_id, z_closure, 1 / (1 + exp(-z_closure)) AS closure_prob, z_duration,\n"
    "       exp(z_duration) - 1 AS hours, exp(z_duration - sd) - 1 AS low_hours, exp(z_duration + sd) - 1 AS high_hours\n"
    "FROM scored",
    """,
pairs AS (SELECT corridor, cause, count(*) AS n FROM cleaned GROUP BY ALL),
pct AS (SELECT s.request_id, CAST(floor(100 * (1 / (1 + exp(-s.z_closure))) + 0.5) AS INTEGER) AS closure_pct,
               n.corridor, n.cause, n.requires_closure
        FROM scored s JOIN normalized n USING (request_id))
SELECT p.request_id, p.closure_pct, p.closure_pct < 35 AS low_likelihood, coalesce(pr.n, 0) AS pair_n,
       coalesce(pr.n, 0) < 15 AS thin_sample, p.requires_closure AS overridden
FROM pct p LEFT JOIN pairs pr ON pr.corridor = p.corridor AND pr.cause = p.cause""",
)

_TRIAGE = """
triage AS (
  SELECT c.incident_id,
    CASE WHEN c.is_high AND c.closure THEN 'critical' WHEN c.is_high THEN 'high' WHEN c.closure THEN 'moderate' ELSE 'low' END AS band,
    (CASE WHEN c.is_high AND c.closure THEN 10 WHEN c.is_high THEN 8 WHEN c.closure THEN 6 ELSE 4 END)::INTEGER AS personnel,
    exp(""" + _linear("duration", "c", "cause", "corridor", _BIN.format(h="c.hour"),
                      "CASE WHEN cp.is_planned THEN 'planned' ELSE 'unplanned' END") + """
        + CASE WHEN c.closure THEN coalesce((SELECT value FROM scalars WHERE model = 'duration' AND feature = 'closure'), 0) ELSE 0 END
    ) - 1 AS predicted_hours,
    c.is_high
  FROM cleaned c LEFT JOIN cause_profile cp USING (cause))"""

TRIAGE_LIVE_FEED = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _WEIGHTS, _TRIAGE) + """
SELECT incident_id, band, personnel, predicted_hours FROM triage"""

FEED_TOTALS = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _WEIGHTS, _TRIAGE) + """
SELECT count(*) AS incidents, count_if(is_high) AS high_priority, count_if(band IN ('high', 'critical')) AS high_or_critical,
       sum(personnel)::BIGINT AS total_personnel
FROM triage"""

_ERRORS = """
errors AS (
  SELECT o.outcome_id, o.session_id, o.incident_id, t.predicted_hours, o.actual_hours,
    CASE WHEN t.predicted_hours > 0 THEN abs(t.predicted_hours - o.actual_hours) / greatest(t.predicted_hours, o.actual_hours)
         ELSE 1.0 END AS error
  FROM outcomes o LEFT JOIN triage t USING (incident_id)
  WHERE o.incident_id IS NOT NULL AND o.actual_hours IS NOT NULL AND NOT isnan(o.actual_hours) AND o.actual_hours > 0)"""

OUTCOME_ERRORS = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _WEIGHTS, _TRIAGE, _ERRORS) + """
SELECT *, CAST(floor(100 - 100 * error + 0.5) AS INTEGER) AS match_pct FROM errors"""

TRACK_FORECAST_ACCURACY = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _WEIGHTS, _TRIAGE, _ERRORS) + """,
running AS (
  SELECT session_id, outcome_id,
    row_number() OVER (PARTITION BY session_id ORDER BY outcome_id)::INTEGER AS seq,
    greatest(0, CAST(floor(100 * (1 - avg(error) OVER (PARTITION BY session_id ORDER BY outcome_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) + 0.5) AS INTEGER)) AS accuracy
  FROM errors)
SELECT session_id, outcome_id, seq, accuracy,
       CASE WHEN accuracy >= 70 THEN 'green' WHEN accuracy >= 40 THEN 'amber' ELSE 'red' END AS signal
FROM running"""

_EXPECTED = """
weekday_shares AS (
  SELECT t.cause, d.weekday, round_even(coalesce(w.c, 0) / greatest(t.with_start, 1), 4) AS share
  FROM cause_totals t CROSS JOIN range(7) d(weekday)
  LEFT JOIN (SELECT cause, weekday, count(*) AS c FROM cleaned WHERE weekday IS NOT NULL GROUP BY ALL) w
    ON w.cause = t.cause AND w.weekday = d.weekday),
days AS (SELECT (DATE '2024-05-06' + CAST(i AS INTEGER)) AS date FROM range(7) t(i)),
expected AS (
  SELECT d.date, CAST((dayofweek(d.date) + 6) % 7 AS INTEGER) AS weekday, h.corridor, h.cause,
    h.rate_per_week * coalesce(ws.share, 1.0 / 7) AS expected,
    h.rate_per_week * coalesce(ws.share, 1.0 / 7) * (0.4 + 0.6 * coalesce(cp.pct_high_priority, 50) / 100) AS risk
  FROM days d CROSS JOIN hotspots h
  LEFT JOIN weekday_shares ws ON ws.cause = h.cause AND ws.weekday = (dayofweek(d.date) + 6) % 7
  LEFT JOIN cause_profile cp ON cp.cause = h.cause)"""

EXPECTED_HOTSPOTS = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _SPAN, _HOTSPOTS, _EXPECTED) + "\nSELECT * FROM expected"

DAILY_OUTLOOK = _with(_CLEAN, _HOUR_SHARES, _CAUSE_PROFILE, _SPAN, _HOTSPOTS, _EXPECTED) + """,
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, cause ORDER BY risk DESC, corridor) AS r FROM expected)
  WHERE r = 1),
picks AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY risk DESC, corridor, cause)::INTEGER AS rank FROM best)
  WHERE rank <= 3 AND expected > 0.05)
SELECT p.date, p.rank, p.cause, cp.label, p.corridor, p.expected, p.risk, cp.peak_hour, cp.is_planned
FROM picks p LEFT JOIN cause_profile cp USING (cause)"""

# Queries stated exactly by reference SQL, by query name.
REFERENCE_SQL = {
    "upsert_incident_store": UPSERT_INCIDENT_STORE,
    "clean_incidents": CLEAN_INCIDENTS,
    "cause_labels": CAUSE_LABELS,
    "headline_kpis": HEADLINE_KPIS,
    "cause_profile": CAUSE_PROFILE,
    "cause_hour_shares": CAUSE_HOUR_SHARES,
    "cause_weekday_shares": CAUSE_WEEKDAY_SHARES,
    "corridor_profile": CORRIDOR_PROFILE,
    "corridor_pair_counts": CORRIDOR_PAIR_COUNTS,
    "zone_corridors": ZONE_CORRIDORS,
    "observation_span": OBSERVATION_SPAN,
    "hotspot_rates": HOTSPOT_RATES,
    "heat_grid": HEAT_GRID,
    "heat_cause_totals": HEAT_CAUSE_TOTALS,
    "corridor_heat": CORRIDOR_HEAT,
    "monthly_trend": MONTHLY_TREND,
    "hour_histogram": HOUR_HISTOGRAM,
    "selectable_causes": SELECTABLE_CAUSES,
    "corridor_top_causes": CORRIDOR_TOP_CAUSES,
    "junction_points": JUNCTION_POINTS,
    "station_points": STATION_POINTS,
    "top_corridors": TOP_CORRIDORS,
    "top_causes": TOP_CAUSES,
    "corridor_ranking": CORRIDOR_RANKING,
    "diversions": DIVERSIONS,
    "model_features": MODEL_FEATURES,
    "class_weights": CLASS_WEIGHTS,
    "leakage_audit": LEAKAGE_AUDIT,
    "feature_vocabulary": FEATURE_VOCABULARY,
    "normalize_requests": NORMALIZE_REQUESTS,
    "predict_requests": PREDICT_REQUESTS,
    "closure_support": CLOSURE_SUPPORT,
    "triage_live_feed": TRIAGE_LIVE_FEED,
    "feed_totals": FEED_TOTALS,
    "outcome_errors": OUTCOME_ERRORS,
    "track_forecast_accuracy": TRACK_FORECAST_ACCURACY,
    "expected_hotspots": EXPECTED_HOTSPOTS,
    "daily_outlook": DAILY_OUTLOOK,
}
