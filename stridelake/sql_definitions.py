"""Plain-SQL statements of what the main queries return, in the DuckDB dialect.

They are independent restatements of the Spark plans over the same Parquet
tables (registered as views under their table names) and are used by the test
suite to cross-check results. They are not used at run time.
"""

from __future__ import annotations

_UP = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LO = "abcdefghijklmnopqrstuvwxyz"

CALENDAR = "DATE '2026-04-01' AS cal_start, DATE '2030-12-31' AS cal_end, DATE '2026-12-31' AS as_of"

WORKOUT_CASE = f"""CASE
      WHEN contains(translate(name, '{_UP}', '{_LO}'), 'tempo') THEN 'Tempo'
      WHEN contains(translate(name, '{_UP}', '{_LO}'), 'interval')
        OR contains(translate(name, '{_UP}', '{_LO}'), 'workout') THEN 'Intervals'
      WHEN contains(translate(name, '{_UP}', '{_LO}'), 'long') THEN 'Long Run'
      WHEN contains(translate(name, '{_UP}', '{_LO}'), 'easy')
        OR contains(translate(name, '{_UP}', '{_LO}'), 'recovery') THEN 'Easy'
      WHEN contains(translate(name, '{_UP}', '{_LO}'), 'race') THEN 'Race'
      ELSE 'Base Run' END"""

_STG = f"""stg AS (
  SELECT activity_id, athlete_id, name, sport_type, {WORKOUT_CASE} AS workout_type,
         start_date, distance / 1000.0 AS distance_km, moving_time, elapsed_time,
         total_elevation_gain AS elevation_m,
         (moving_time / 60.0) / (distance / 1000.0) AS avg_pace_min_per_km,
         average_heartrate, max_heartrate, average_cadence * 2.0 AS average_cadence,
         calories, gear_id, start_latlng, map_polyline, source, ingested_at
  FROM run_activities
  WHERE sport_type IN ('Run', 'TrailRun') AND average_heartrate IS NOT NULL
    AND gear_id IS NOT NULL AND average_cadence IS NOT NULL
    AND distance > 0 AND moving_time > 0
)"""

_FCT = """fct AS (
  SELECT s.activity_id, s.athlete_id, s.name, s.sport_type, s.workout_type, s.start_date,
         CAST(timezone('UTC', s.start_date) AS DATE) AS date_day, s.distance_km, s.moving_time,
         s.moving_time / 60.0 AS moving_time_min, s.elapsed_time, s.elevation_m,
         s.avg_pace_min_per_km, s.average_heartrate, s.max_heartrate, s.average_cadence,
         s.calories, s.gear_id, g.name AS gear_name, s.source, s.ingested_at
  FROM stg s LEFT JOIN gear_records g ON s.gear_id = g.gear_id
)"""

_DAILY = f"""params AS (SELECT {CALENDAR}),
days AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM params, generate_series(cal_start, least(cal_end, as_of), INTERVAL 1 DAY) t(d)
),
athletes AS (SELECT DISTINCT athlete_id FROM fct),
totals AS (
  SELECT athlete_id, date_day, count(*) AS n, sum(distance_km) AS km,
         sum(moving_time_min) AS mins, sum(elevation_m) AS elev
  FROM fct GROUP BY athlete_id, date_day
),
daily AS (
  SELECT a.athlete_id, d.date_day, CAST(coalesce(t.n, 0) AS BIGINT) AS total_runs,
         coalesce(t.km, 0.0) AS total_distance_km, coalesce(t.mins, 0.0) AS total_moving_time_min,
         coalesce(t.elev, 0.0) AS total_elevation_m, coalesce(t.n, 0) = 0 AS is_rest_day
  FROM athletes a CROSS JOIN days d
  LEFT JOIN totals t ON t.athlete_id = a.athlete_id AND t.date_day = d.date_day
)"""

_WEEKLY = """weekly AS (
  SELECT athlete_id, CAST(year(date_day) AS INT) AS year, CAST(weekofyear(date_day) AS INT) AS week_number,
         min(date_day) AS week_start_date, CAST(sum(total_runs) AS BIGINT) AS total_runs,
         sum(total_distance_km) AS total_distance_km,
         sum(total_moving_time_min) AS total_moving_time_min,
         sum(total_elevation_m) AS total_elevation_m,
         CASE WHEN sum(total_distance_km) > 0
              THEN sum(total_moving_time_min) / sum(total_distance_km) END AS avg_pace_min_per_km
  FROM daily GROUP BY athlete_id, year(date_day), weekofyear(date_day)
)"""

_LOAD = """load AS (
  SELECT athlete_id, date_day, total_distance_km AS daily_distance,
         avg(total_distance_km) OVER (PARTITION BY athlete_id ORDER BY date_day
                                      ROWS BETWEEN 41 PRECEDING AND CURRENT ROW) AS ctl,
         avg(total_distance_km) OVER (PARTITION BY athlete_id ORDER BY date_day
                                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS atl
  FROM daily
)"""

_DURATIONS = """durations AS (
  SELECT activity_id, time_offset, athlete_id, heartrate,
         CAST(time_offset - lag(time_offset) OVER (PARTITION BY activity_id ORDER BY time_offset)
              AS INT) AS seconds_elapsed
  FROM sensor_samples WHERE heartrate IS NOT NULL
)"""

_BANDS = """bands(zone, min_hr, max_hr) AS (
  VALUES ('Z1', 0, 144), ('Z2', 145, 157), ('Z3', 158, 171), ('Z4', 172, 183), ('Z5', 184, 220)
)"""

_ZONES = f"""{_DURATIONS},
{_BANDS},
zones AS (
  SELECT d.activity_id, d.athlete_id, b.zone, CAST(sum(d.seconds_elapsed) AS BIGINT) AS seconds_in_zone
  FROM durations d JOIN bands b
    ON d.heartrate >= b.min_hr AND d.heartrate <= b.max_hr AND NOT isnan(d.heartrate)
  WHERE d.seconds_elapsed IS NOT NULL
  GROUP BY d.activity_id, d.athlete_id, b.zone
)"""

STG_ACTIVITIES_SQL = f"WITH {_STG} SELECT * FROM stg"

CLASSIFY_WORKOUTS_SQL = f"SELECT activity_id, athlete_id, {WORKOUT_CASE} AS workout_type FROM run_activities"

STG_GPS_POINTS_SQL = """SELECT activity_id, time_offset, athlete_id, latitude, longitude, altitude, velocity,
       distance AS cumulative_distance_m, source, ingested_at
FROM sensor_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

STG_SPLITS_SQL = """SELECT activity_id, lap_index, athlete_id, distance / 1000.0 AS lap_distance_km,
       elapsed_time, moving_time,
       CASE WHEN distance > 0 THEN (moving_time / 60.0) / (distance / 1000.0) END AS pace_min_per_km,
       average_heartrate, max_heartrate, average_cadence
FROM lap_splits"""

SAMPLE_DURATIONS_SQL = f"WITH {_DURATIONS} SELECT * FROM durations"

STG_HEARTRATE_ZONES_SQL = f"WITH {_ZONES} SELECT * FROM zones"

HR_ZONE_BANDS_SQL = f"WITH {_BANDS} SELECT zone, CAST(min_hr AS INT) AS min_hr, CAST(max_hr AS INT) AS max_hr FROM bands"

DIM_DATE_SQL = """SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       CAST(day(d) AS INT) AS day_of_month, CAST(isodow(d) AS INT) AS day_of_week_iso,
       dayname(d) AS day_name, isodow(d) IN (6, 7) AS is_weekend,
       CAST(weekofyear(d) AS INT) AS week_number, CAST(quarter(d) AS INT) AS quarter
FROM generate_series(DATE '2026-04-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)"""

DIM_GEAR_SQL = f"""WITH {_STG},
used AS (SELECT gear_id, sum(distance_km) AS km FROM stg GROUP BY gear_id)
SELECT g.gear_id, g.athlete_id, g.name, g.brand_name, g.model_name,
       coalesce(u.km, 0.0) AS cumulative_distance_km, g.retired
FROM gear_records g LEFT JOIN used u ON g.gear_id = u.gear_id"""

FCT_ACTIVITIES_SQL = f"WITH {_STG}, {_FCT} SELECT * FROM fct"

FCT_DAILY_TRAINING_LOG_SQL = f"WITH {_STG}, {_FCT}, {_DAILY} SELECT * FROM daily"

FCT_WEEKLY_SUMMARY_SQL = f"WITH {_STG}, {_FCT}, {_DAILY}, {_WEEKLY} SELECT * FROM weekly"

FCT_MONTHLY_VOLUME_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}
SELECT athlete_id, CAST(year(date_day) AS INT) AS year, CAST(month(date_day) AS INT) AS month,
       min(date_day) AS month_start_date, CAST(sum(total_runs) AS BIGINT) AS total_runs,
       sum(total_distance_km) AS total_distance_km, sum(total_moving_time_min) AS total_moving_time_min,
       sum(total_elevation_m) AS total_elevation_m
FROM daily GROUP BY athlete_id, year(date_day), month(date_day)"""

TRAINING_LOAD_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}
SELECT athlete_id, date_day, daily_distance, ctl, atl, ctl - atl AS tsb FROM load"""

PACE_TREND_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_WEEKLY}
SELECT athlete_id, week_start_date, avg_pace_min_per_km,
       avg(avg_pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date
                                      ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_4w_pace,
       avg(avg_pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date
                                      ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS rolling_8w_pace,
       avg(avg_pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date
                                      ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12w_pace
FROM weekly"""

HR_ZONE_DISTRIBUTION_SQL = f"""WITH {_STG}, {_FCT}, {_ZONES}
SELECT f.athlete_id, f.date_day, z.zone, CAST(sum(z.seconds_in_zone) AS BIGINT) AS total_seconds_in_zone,
       sum(z.seconds_in_zone) / 60.0 AS total_minutes_in_zone
FROM zones z JOIN fct f ON z.activity_id = f.activity_id
GROUP BY f.athlete_id, f.date_day, z.zone"""

# Query name -> SQL text.
DEFINITIONS = {
    "stg_activities": STG_ACTIVITIES_SQL,
    "classify_workouts": CLASSIFY_WORKOUTS_SQL,
    "stg_gps_points": STG_GPS_POINTS_SQL,
    "stg_splits": STG_SPLITS_SQL,
    "sample_durations": SAMPLE_DURATIONS_SQL,
    "stg_heartrate_zones": STG_HEARTRATE_ZONES_SQL,
    "hr_zone_bands": HR_ZONE_BANDS_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_gear": DIM_GEAR_SQL,
    "fct_activities": FCT_ACTIVITIES_SQL,
    "fct_daily_training_log": FCT_DAILY_TRAINING_LOG_SQL,
    "fct_weekly_summary": FCT_WEEKLY_SUMMARY_SQL,
    "fct_monthly_volume": FCT_MONTHLY_VOLUME_SQL,
    "training_load": TRAINING_LOAD_SQL,
    "pace_trend": PACE_TREND_SQL,
    "hr_zone_distribution": HR_ZONE_DISTRIBUTION_SQL,
}

# ---- filtered views, with the default ranges (30-day, 3-month and 7-day presets at 2026-12-31) ----

_R30 = "DATE '2026-12-02' AND DATE '2026-12-31'"
_R90 = "DATE '2026-10-03' AND DATE '2026-12-31'"
_R7 = "DATE '2026-12-25' AND DATE '2026-12-31'"
_FILTERED = f"filtered AS (SELECT * FROM fct WHERE date_day BETWEEN {_R30} AND sport_type IN ('Run'))"


def _pace_text(x: str, null_text: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN {null_text} ELSE printf('%d:%02d', CAST(floor({x}) AS BIGINT), "
            f"CAST(floor(({x} - floor({x})) * 60) AS BIGINT)) END")


FILTER_ACTIVITIES_SQL = f"WITH {_STG}, {_FCT}, {_FILTERED} SELECT * FROM filtered"

PERIOD_KPIS_SQL = f"""WITH {_STG}, {_FCT}, {_FILTERED}
SELECT a.athlete_id, coalesce(sum(f.distance_km), 0.0) AS total_distance, CAST(count(f.activity_id) AS BIGINT) AS total_runs,
       avg(f.avg_pace_min_per_km) AS avg_pace, coalesce(sum(f.moving_time_min / 60.0), 0.0) AS total_duration_hr,
       coalesce(sum(f.elevation_m), 0.0) AS total_elevation
FROM (SELECT DISTINCT athlete_id FROM fct) a LEFT JOIN filtered f ON f.athlete_id = a.athlete_id
GROUP BY a.athlete_id"""

LIFETIME_STATS_SQL = f"""WITH {_STG}, {_FCT}
SELECT athlete_id, CAST(count(*) FILTER (WHERE sport_type = 'Run') AS BIGINT) AS total_runs,
       sum(distance_km) FILTER (WHERE sport_type = 'Run') AS total_distance,
       sum(moving_time_min / 60.0) FILTER (WHERE sport_type = 'Run') AS total_hours,
       sum(elevation_m) FILTER (WHERE sport_type = 'Run') AS total_elevation
FROM fct GROUP BY athlete_id"""

LATEST_ACTIVITY_SQL = f"""WITH {_STG}, {_FCT},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY date_day DESC, start_date DESC, activity_id DESC) AS rn
  FROM fct WHERE sport_type = 'Run' AND date_day IS NOT NULL
)
SELECT athlete_id, activity_id, name, date_day, distance_km,
       CASE WHEN distance_km > 0 THEN moving_time_min / distance_km END AS avg_pace
FROM ranked WHERE rn = 1"""

DAILY_ACTIVITY_SUMMARY_SQL = f"""WITH {_STG}, {_FCT}, {_FILTERED}
SELECT athlete_id, date_day, sum(distance_km) AS metric_value,
       array_to_string(list_sort(list_distinct(list(coalesce(workout_type, 'Regular')))), ', ') AS workout_types,
       CASE WHEN sum(distance_km) > 0 THEN round(sum(moving_time_min) / sum(distance_km), 2) END AS avg_pace
FROM filtered GROUP BY athlete_id, date_day"""

ACTIVITY_HEATMAP_SQL = f"""WITH {_STG}, {_FCT}, {_FILTERED},
summary AS (
  SELECT athlete_id, date_day, sum(distance_km) AS metric_value,
         array_to_string(list_sort(list_distinct(list(coalesce(workout_type, 'Regular')))), ', ') AS workout_types,
         CASE WHEN sum(distance_km) > 0 THEN round(sum(moving_time_min) / sum(distance_km), 2) END AS avg_pace
  FROM filtered GROUP BY athlete_id, date_day
),
spine AS (
  SELECT a.athlete_id, CAST(d AS DATE) AS date_day
  FROM (SELECT DISTINCT athlete_id FROM fct) a,
       generate_series(DATE '2026-12-02', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
)
SELECT s.athlete_id, s.date_day, coalesce(m.metric_value, 0.0) AS metric_value,
       coalesce(m.workout_types, 'None') AS workout_types, m.avg_pace,
       CASE WHEN m.avg_pace IS NULL THEN 'N/A' ELSE {_pace_text('m.avg_pace', "''")} || ' /km' END AS pace_text
FROM spine s LEFT JOIN summary m ON m.athlete_id = s.athlete_id AND m.date_day = s.date_day"""

WORKOUT_MIX_SQL = f"""WITH {_STG}, {_FCT}, {_FILTERED},
counts AS (SELECT athlete_id, coalesce(workout_type, 'Regular') AS workout_type, CAST(count(*) AS BIGINT) AS run_count
           FROM filtered GROUP BY 1, 2)
SELECT athlete_id, workout_type, run_count, run_count / sum(run_count) OVER (PARTITION BY athlete_id) AS share
FROM counts"""

WORKOUT_TYPES_SQL = f"""WITH {_STG}, {_FCT}
SELECT DISTINCT athlete_id, coalesce(workout_type, 'Regular') AS workout_type FROM fct"""

DISTANCE_TREND_DAILY_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY},
rolled AS (
  SELECT athlete_id, date_day, total_distance_km AS distance,
         avg(total_distance_km) OVER (PARTITION BY athlete_id ORDER BY date_day
                                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d
  FROM daily
)
SELECT * FROM rolled WHERE date_day BETWEEN {_R30}"""

DISTANCE_TREND_WEEKLY_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_WEEKLY},
rolled AS (
  SELECT athlete_id, week_start_date, total_distance_km AS distance,
         avg(total_distance_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date
                                      ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_4w
  FROM weekly
)
SELECT * FROM rolled WHERE week_start_date BETWEEN {_R90}"""

_TREND = """trend AS (
  SELECT athlete_id, week_start_date, avg_pace_min_per_km,
         avg(avg_pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date
                                        ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_4w_pace,
         avg(avg_pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date
                                        ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS rolling_8w_pace,
         avg(avg_pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY week_start_date
                                        ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12w_pace
  FROM weekly
)"""

WEEKLY_PACE_RANGE_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_WEEKLY}, {_TREND}
SELECT athlete_id, week_start_date, avg_pace_min_per_km AS weekly_pace, rolling_4w_pace, rolling_8w_pace,
       rolling_12w_pace
FROM trend WHERE week_start_date BETWEEN {_R90}"""

DAILY_PACE_LOOKUP_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_WEEKLY}, {_TREND},
spine AS (
  SELECT a.athlete_id, CAST(d AS DATE) AS date_day
  FROM (SELECT DISTINCT athlete_id FROM trend) a,
       generate_series(DATE '2026-12-25', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
)
SELECT s.athlete_id, s.date_day, t.avg_pace_min_per_km AS weekly_pace, t.rolling_4w_pace, t.rolling_8w_pace,
       t.rolling_12w_pace
FROM spine s LEFT JOIN trend t
  ON t.athlete_id = s.athlete_id AND t.week_start_date = CAST(date_trunc('week', s.date_day) AS DATE)"""

PACE_VS_HEARTRATE_SQL = f"""WITH {_STG}, {_FCT}, {_FILTERED}
SELECT athlete_id, activity_id, date_day, name, distance_km, avg_pace_min_per_km, average_heartrate,
       coalesce(workout_type, 'Regular') AS workout_type
FROM filtered WHERE avg_pace_min_per_km IS NOT NULL AND average_heartrate IS NOT NULL"""

ZONE_TOTALS_SQL = f"""WITH {_STG}, {_FCT}, {_ZONES},
dist AS (
  SELECT f.athlete_id, f.date_day, z.zone, sum(z.seconds_in_zone) / 60.0 AS total_minutes_in_zone
  FROM zones z JOIN fct f ON z.activity_id = f.activity_id GROUP BY 1, 2, 3
),
totals AS (SELECT athlete_id, zone, sum(total_minutes_in_zone) AS total_minutes FROM dist
           WHERE date_day BETWEEN {_R30} GROUP BY 1, 2)
SELECT athlete_id, zone, total_minutes, total_minutes / sum(total_minutes) OVER (PARTITION BY athlete_id) AS share
FROM totals"""

ZONE_TIME_BY_WORKOUT_SQL = f"""WITH {_STG}, {_FCT}, {_ZONES}, {_FILTERED},
totals AS (
  SELECT f.athlete_id, coalesce(f.workout_type, 'Regular') AS workout_type, z.zone,
         CAST(count(DISTINCT f.activity_id) AS INT) AS run_count, sum(z.seconds_in_zone) / 60.0 AS minutes_in_zone
  FROM zones z JOIN filtered f ON z.activity_id = f.activity_id GROUP BY 1, 2, 3
)
SELECT *, minutes_in_zone / sum(minutes_in_zone) OVER (PARTITION BY athlete_id, workout_type) AS share FROM totals"""

CADENCE_BY_WORKOUT_SQL = f"""WITH {_STG}, {_FCT}, {_FILTERED}
SELECT athlete_id, coalesce(workout_type, 'Regular') AS workout_type, avg(average_cadence) AS avg_cadence
FROM filtered WHERE average_cadence IS NOT NULL GROUP BY 1, 2"""

_RAMP = f"""kept AS (SELECT athlete_id, date_day, daily_distance, ctl, atl, ctl - atl AS tsb FROM load
         WHERE date_day BETWEEN {_R30}),
ramp AS (
  SELECT *, ctl - lag(ctl, 7) OVER (PARTITION BY athlete_id ORDER BY date_day) AS ramp_rate FROM kept
)"""

TRAINING_LOAD_RANGE_SQL = f"WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}, {_RAMP} SELECT athlete_id, date_day, daily_distance, ctl, atl, tsb FROM kept"

RAMP_RATE_SQL = f"WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}, {_RAMP} SELECT athlete_id, date_day, ctl, ramp_rate FROM ramp"

FORM_STATUS_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}
SELECT athlete_id, date_day, ctl - atl AS tsb,
       CASE WHEN ctl - atl IS NULL THEN 'NO DATA' WHEN ctl - atl > 10 THEN 'DETRAINING' WHEN ctl - atl > 3 THEN 'FRESH'
            WHEN ctl - atl >= -4 THEN 'OPTIMAL' WHEN ctl - atl >= -10 THEN 'HEAVY' ELSE 'OVERREACHING' END AS form_status
FROM load"""

_RAMP_LABEL = """CASE WHEN {r} IS NULL THEN 'NO DATA' WHEN {r} < 0 THEN 'DETRAINING' WHEN {r} <= 3 THEN 'CONSERVATIVE'
            WHEN {r} <= 5 THEN 'OPTIMAL BUILD' WHEN {r} <= 8 THEN 'AGGRESSIVE' ELSE 'HIGH INJURY RISK' END"""

RAMP_STATUS_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}, {_RAMP}
SELECT athlete_id, date_day, ramp_rate, {_RAMP_LABEL.format(r='ramp_rate')} AS ramp_status FROM ramp"""

RAMP_RISK_PERIODS_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}, {_RAMP},
flagged AS (
  SELECT athlete_id, date_day, coalesce(ramp_rate > 8, false) AS at_risk,
         lead(date_day) OVER (PARTITION BY athlete_id ORDER BY date_day) AS next_day,
         row_number() OVER (PARTITION BY athlete_id ORDER BY date_day) AS rn
  FROM ramp
),
islands AS (
  SELECT *, rn - row_number() OVER (PARTITION BY athlete_id ORDER BY date_day) AS grp FROM flagged WHERE at_risk
)
SELECT athlete_id, min(date_day) AS start_date, arg_max(coalesce(next_day, date_day), date_day) AS end_date
FROM islands GROUP BY athlete_id, grp"""

LOAD_EXTREMES_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}, {_RAMP}
SELECT athlete_id, min(least(ctl, atl, tsb)) AS min_value, max(greatest(ctl, atl, tsb)) AS max_value,
       max(daily_distance) AS max_daily_distance
FROM kept GROUP BY athlete_id"""

RAMP_WEEKLY_SAMPLES_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}, {_RAMP},
numbered AS (
  SELECT athlete_id, date_day, ramp_rate,
         row_number() OVER (PARTITION BY athlete_id ORDER BY date_day DESC) - 1 AS k
  FROM ramp WHERE ramp_rate IS NOT NULL
)
SELECT athlete_id, date_day, ramp_rate FROM numbered WHERE k % 7 = 0"""

FORM_SNAPSHOT_SQL = f"""WITH {_STG}, {_FCT}, {_DAILY}, {_LOAD}, {_RAMP},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY date_day DESC) AS back,
         count(*) OVER (PARTITION BY athlete_id) AS n,
         first_value(tsb) OVER (PARTITION BY athlete_id ORDER BY date_day) AS first_tsb
  FROM ramp
),
last AS (SELECT * FROM numbered WHERE back = 1),
eighth AS (SELECT athlete_id, tsb AS tsb8, ramp_rate AS ramp8 FROM numbered WHERE back = 8)
SELECT l.athlete_id, l.date_day AS latest_date, l.tsb AS latest_tsb,
       CASE WHEN l.tsb IS NULL THEN 'NO DATA' WHEN l.tsb > 10 THEN 'DETRAINING' WHEN l.tsb > 3 THEN 'FRESH'
            WHEN l.tsb >= -4 THEN 'OPTIMAL' WHEN l.tsb >= -10 THEN 'HEAVY' ELSE 'OVERREACHING' END AS form_status,
       CASE WHEN l.n > 7 THEN e.tsb8 WHEN l.n > 1 THEN l.first_tsb ELSE l.tsb END AS tsb_week_ago,
       l.ramp_rate AS latest_ramp, {_RAMP_LABEL.format(r='l.ramp_rate')} AS ramp_status,
       CASE WHEN l.n > 7 THEN e.ramp8 ELSE 0.0 END AS ramp_week_ago
FROM last l LEFT JOIN eighth e ON e.athlete_id = l.athlete_id"""

_DIM_GEAR = f"""used AS (SELECT gear_id, sum(distance_km) AS km FROM stg GROUP BY gear_id),
dim_gear AS (
  SELECT g.gear_id, g.athlete_id, g.name, g.brand_name, g.model_name,
         coalesce(u.km, 0.0) AS cumulative_distance_km, g.retired
  FROM gear_records g LEFT JOIN used u ON g.gear_id = u.gear_id
),
wear AS (
  SELECT athlete_id, gear_id, name, brand_name, model_name, cumulative_distance_km, retired,
         cumulative_distance_km / 700.0 * 100.0 AS percent_used
  FROM dim_gear WHERE cumulative_distance_km > 0
)"""

GEAR_WEAR_SQL = f"""WITH {_STG}, {_DIM_GEAR}
SELECT *, percent_used >= 70 AS past_70, percent_used >= 100 AS past_100,
       printf('%.1f', cumulative_distance_km) || ' km — ' || printf('%.0f', percent_used) || '% used' AS label
FROM wear"""

_USAGE = f"""usage AS (
  SELECT athlete_id, CAST(date_trunc('week', date_day) AS DATE) AS week, gear_name, sum(distance_km) AS distance
  FROM fct WHERE date_day BETWEEN {_R90} AND gear_name IS NOT NULL GROUP BY 1, 2, 3
),
weeks AS (SELECT DISTINCT athlete_id, week FROM usage),
firsts AS (SELECT athlete_id, gear_name, min(week) AS first_week FROM usage GROUP BY 1, 2),
grid AS (
  SELECT w.athlete_id, w.week, f.gear_name, coalesce(u.distance, 0.0) AS distance
  FROM firsts f JOIN weeks w ON w.athlete_id = f.athlete_id AND w.week >= f.first_week
  LEFT JOIN usage u ON u.athlete_id = w.athlete_id AND u.week = w.week AND u.gear_name = f.gear_name
)"""

GEAR_WEEKLY_USAGE_SQL = f"WITH {_STG}, {_FCT}, {_USAGE} SELECT * FROM usage"

WEEKLY_GEAR_MILEAGE_BY_SPORT_SQL = f"""WITH {_STG}, {_FCT}
SELECT athlete_id, CAST(date_trunc('week', date_day) AS DATE) AS week, gear_name, sport_type,
       sum(distance_km) AS distance_km, CAST(count(*) AS INT) AS run_count
FROM fct WHERE date_day BETWEEN {_R90} AND gear_name IS NOT NULL GROUP BY 1, 2, 3, 4"""

GEAR_WEEK_GRID_SQL = f"WITH {_STG}, {_FCT}, {_USAGE} SELECT athlete_id, week, gear_name, distance FROM grid"

GEAR_ROTATION_SQL = f"""WITH {_STG}, {_FCT}, {_USAGE}, {_DIM_GEAR},
flags AS (SELECT athlete_id, name, bool_or(coalesce(retired, false)) AS retired FROM wear GROUP BY 1, 2),
lagged AS (
  SELECT g.*, lag(distance) OVER (PARTITION BY athlete_id, gear_name ORDER BY week) AS prev_distance FROM grid g
)
SELECT l.athlete_id, l.week, l.gear_name, l.distance, l.prev_distance,
       CASE WHEN l.distance = 0 AND l.prev_distance > 0 AND coalesce(f.retired, false) THEN 'retired'
            WHEN l.distance = 0 AND l.prev_distance > 0 THEN 'benched' ELSE '' END AS note
FROM lagged l LEFT JOIN flags f ON f.athlete_id = l.athlete_id AND f.name = l.gear_name"""

ACTIVITY_LIST_SQL = f"""WITH {_STG}, {_FCT}, {_FILTERED}
SELECT athlete_id, activity_id,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY date_day DESC, start_date DESC, activity_id DESC) AS INT)
         AS list_position,
       date_day, name, sport_type, coalesce(workout_type, 'Regular') AS workout_type, distance_km, moving_time_min,
       {_pace_text('avg_pace_min_per_km', "''")} AS pace_text, elevation_m, average_heartrate, gear_name,
       strftime(date_day, '%Y-%m-%d') || ' - ' || coalesce(name, 'None') || ' (' || printf('%.1f', distance_km) || 'km)'
         AS label
FROM filtered"""

ACTIVITY_SPLITS_SQL = """SELECT activity_id, lap_index, athlete_id, distance / 1000.0 AS lap_distance_km, moving_time,
       average_heartrate,
       CASE WHEN distance > 0 THEN (moving_time / 60.0) / (distance / 1000.0) END AS pace_min_per_km
FROM lap_splits"""

LAP_PACING_SQL = f"""WITH laps AS (
  SELECT activity_id, lap_index, athlete_id, round_even(distance / 1000.0 * 10, 0) / 10 AS lap_distance_km,
         round_even(average_heartrate * 10, 0) / 10 AS average_heartrate,
         round_even(CASE WHEN distance > 0 THEN (moving_time / 60.0) / (distance / 1000.0) END * 10, 0) / 10
           AS pace_min_per_km
  FROM lap_splits
),
kept AS (SELECT *, CASE WHEN pace_min_per_km > 0 THEN 1.0 / pace_min_per_km ELSE 0.0 END AS speed
         FROM laps WHERE lap_distance_km > 0)
SELECT activity_id, lap_index, athlete_id, lap_distance_km, average_heartrate, pace_min_per_km, speed,
       CASE WHEN max(speed) OVER (PARTITION BY activity_id) > 0
            THEN speed / max(speed) OVER (PARTITION BY activity_id) * 100.0 ELSE 0.0 END AS width_pct,
       {_pace_text('pace_min_per_km', 'NULL')} AS pace_text
FROM kept"""

CALENDAR_GRID_SQL = f"""WITH {_STG}, {_FCT},
spine AS (
  SELECT a.athlete_id, CAST(d AS DATE) AS date_day
  FROM (SELECT DISTINCT athlete_id FROM fct) a,
       generate_series(DATE '2026-12-02', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
),
summary AS (SELECT athlete_id, date_day, sum(distance_km) AS km FROM fct
            WHERE date_day BETWEEN {_R30} AND sport_type IN ('Run') GROUP BY 1, 2),
labelled AS (
  SELECT s.athlete_id, s.date_day, CAST(isodow(s.date_day) - 1 AS INT) AS weekday,
         printf('%d-W%02d', year(s.date_day), weekofyear(s.date_day)) AS week_label,
         coalesce(m.km, 0.0) AS metric_value
  FROM spine s LEFT JOIN summary m ON m.athlete_id = s.athlete_id AND m.date_day = s.date_day
),
firsts AS (SELECT *, min(date_day) OVER (PARTITION BY athlete_id, week_label) AS first_day FROM labelled)
SELECT athlete_id, date_day, weekday, week_label,
       CAST(dense_rank() OVER (PARTITION BY athlete_id ORDER BY first_day) AS INT) AS week_order, metric_value
FROM firsts"""

PERIOD_COMPARISON_SQL = f"""WITH {_STG}, {_FCT},
periods AS (
  SELECT a.athlete_id, p.period,
         coalesce(sum(f.distance_km), 0.0) AS total_distance, CAST(count(f.activity_id) AS DOUBLE) AS total_runs,
         avg(f.avg_pace_min_per_km) AS avg_pace, coalesce(sum(f.moving_time_min / 60.0), 0.0) AS total_duration_hr,
         coalesce(sum(f.elevation_m), 0.0) AS total_elevation
  FROM (SELECT DISTINCT athlete_id FROM fct) a
  CROSS JOIN (VALUES ('cur', DATE '2026-12-02', DATE '2026-12-31'), ('prev', DATE '2026-11-02', DATE '2026-12-01'))
       p(period, s, e)
  LEFT JOIN fct f ON f.athlete_id = a.athlete_id AND f.date_day BETWEEN p.s AND p.e AND f.sport_type IN ('Run')
  GROUP BY a.athlete_id, p.period
),
long AS (
  SELECT athlete_id, period, 'total_distance' AS metric, total_distance AS v FROM periods
  UNION ALL SELECT athlete_id, period, 'total_runs', total_runs FROM periods
  UNION ALL SELECT athlete_id, period, 'avg_pace', avg_pace FROM periods
  UNION ALL SELECT athlete_id, period, 'total_duration_hr', total_duration_hr FROM periods
  UNION ALL SELECT athlete_id, period, 'total_elevation', total_elevation FROM periods
),
paired AS (
  SELECT c.athlete_id, c.metric, c.v AS current_value, p.v AS previous_value
  FROM (SELECT * FROM long WHERE period = 'cur') c JOIN (SELECT * FROM long WHERE period = 'prev') p
    ON c.athlete_id = p.athlete_id AND c.metric = p.metric
),
changed AS (
  SELECT *, CASE WHEN previous_value IS NULL OR previous_value = 0 OR current_value IS NULL THEN NULL
                 WHEN metric = 'avg_pace' THEN previous_value - current_value
                 ELSE (current_value - previous_value) / previous_value * 100 END AS change
  FROM paired
)
SELECT athlete_id, metric, current_value, previous_value, change,
       CASE WHEN change IS NULL THEN NULL
            WHEN metric = 'avg_pace' THEN CASE WHEN change > 0 THEN 'faster' WHEN change < 0 THEN 'slower' ELSE 'flat' END
            WHEN abs(change) < 0.05 THEN 'flat' WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
FROM changed"""

DEFINITIONS.update({
    "filter_activities": FILTER_ACTIVITIES_SQL,
    "period_kpis": PERIOD_KPIS_SQL,
    "period_comparison": PERIOD_COMPARISON_SQL,
    "lifetime_stats": LIFETIME_STATS_SQL,
    "latest_activity": LATEST_ACTIVITY_SQL,
    "daily_activity_summary": DAILY_ACTIVITY_SUMMARY_SQL,
    "activity_heatmap": ACTIVITY_HEATMAP_SQL,
    "calendar_grid": CALENDAR_GRID_SQL,
    "workout_mix": WORKOUT_MIX_SQL,
    "workout_types": WORKOUT_TYPES_SQL,
    "distance_trend_daily": DISTANCE_TREND_DAILY_SQL,
    "distance_trend_weekly": DISTANCE_TREND_WEEKLY_SQL,
    "weekly_pace_range": WEEKLY_PACE_RANGE_SQL,
    "daily_pace_lookup": DAILY_PACE_LOOKUP_SQL,
    "pace_vs_heartrate": PACE_VS_HEARTRATE_SQL,
    "zone_totals": ZONE_TOTALS_SQL,
    "zone_time_by_workout": ZONE_TIME_BY_WORKOUT_SQL,
    "cadence_by_workout": CADENCE_BY_WORKOUT_SQL,
    "training_load_range": TRAINING_LOAD_RANGE_SQL,
    "ramp_rate": RAMP_RATE_SQL,
    "form_status": FORM_STATUS_SQL,
    "ramp_status": RAMP_STATUS_SQL,
    "ramp_risk_periods": RAMP_RISK_PERIODS_SQL,
    "load_extremes": LOAD_EXTREMES_SQL,
    "ramp_weekly_samples": RAMP_WEEKLY_SAMPLES_SQL,
    "form_snapshot": FORM_SNAPSHOT_SQL,
    "gear_wear": GEAR_WEAR_SQL,
    "gear_weekly_usage": GEAR_WEEKLY_USAGE_SQL,
    "weekly_gear_mileage_by_sport": WEEKLY_GEAR_MILEAGE_BY_SPORT_SQL,
    "gear_week_grid": GEAR_WEEK_GRID_SQL,
    "gear_rotation": GEAR_ROTATION_SQL,
    "activity_list": ACTIVITY_LIST_SQL,
    "activity_splits": ACTIVITY_SPLITS_SQL,
    "lap_pacing": LAP_PACING_SQL,
})
