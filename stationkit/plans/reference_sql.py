"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each statement runs over the tables registered as views under their own
names and is an independent, plain statement of a job's result: tests run
both and compare the rows. Sums of values are exact decimal sums
in both engines; year and month are cast to INTEGER as in Spark.
"""

# Parsed station list: usable lines only, the smallest line number wins.
STATIONS_CTE = r"""
station_fields AS (
    SELECT line_no, string_split(line, ';') AS f FROM station_lines
),
usable_station_lines AS (
    SELECT line_no,
           TRY_CAST(trim(f[1]) AS BIGINT) AS station,
           f[2] AS name,
           TRY_CAST(trim(f[4]) AS DOUBLE) AS latitude,
           TRY_CAST(trim(f[5]) AS DOUBLE) AS longitude
    FROM station_fields
    WHERE len(f) >= 5
      AND regexp_full_match(trim(f[1]), '[0-9]+')
      AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(trim(f[5]), '[+-]?[0-9]+(\.[0-9]+)?')
),
stations AS (
    SELECT station,
           arg_min(name, line_no) AS name,
           arg_min(latitude, line_no) AS latitude,
           arg_min(longitude, line_no) AS longitude
    FROM usable_station_lines
    WHERE station IS NOT NULL
    GROUP BY station
)"""


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance on a 6367 km sphere, as the jobs compute it."""
    h = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"(2 * 6367.0 * asin(sqrt(least({h}, 1.0))))"


# Hour from 'HH:MM:SS', null unless it is 0-24.
CLOCK_HOUR = (
    "CASE WHEN regexp_matches(time, '^[0-9]{2}') "
    "AND CAST(substr(time, 1, 2) AS INTEGER) BETWEEN 0 AND 24 "
    "THEN CAST(substr(time, 1, 2) AS INTEGER) END"
)

# Seasonal day number: non-leap month start offsets plus the day of month.
SEASON_DAY = "([0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][month({d})] + day({d}))"


def _season_gap(d: str, t: str) -> str:
    gap = f"abs({SEASON_DAY.format(d=d)} - {SEASON_DAY.format(d=t)})"
    return f"(CASE WHEN {gap} > 183 THEN 366 - {gap} ELSE {gap} END)"


def _month31_gap(d: str, t: str) -> str:
    return f"abs((31 * month({d}) + day({d})) - (31 * month({t}) + day({t})))"


def _leap_year_gap(d: str, t: str) -> str:
    return (
        f"abs(datediff('day', make_date(2000, month({d}), day({d})), "
        f"make_date(2000, month({t}), day({t}))))"
    )


def _hour_gap_circular(h: str, t: str) -> str:
    return f"least(abs({h} - {t}), 24 - abs({h} - {t}))"


def _hour_gap_forward(h: str, t: str) -> str:
    return f"((({h} - {t}) % 24 + 24) % 24)"


YEARLY_EXTREMES_1950_2014 = """
SELECT CAST(year(date) AS INTEGER) AS year, max(value) AS max_temp, min(value) AS min_temp
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1
"""

YEARLY_EXTREMES_ALL_YEARS = """
SELECT CAST(year(date) AS INTEGER) AS year, max(value) AS max_temp, min(value) AS min_temp
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1
"""

YEARLY_COLDEST_READINGS = """
WITH t AS (SELECT CAST(year(date) AS INTEGER) AS year, value, station
           FROM temperature_readings WHERE value IS NOT NULL),
     m AS (SELECT year, min(value) AS v FROM t GROUP BY year)
SELECT t.year, t.value, t.station FROM t JOIN m ON t.year = m.year AND t.value = m.v
"""

YEARLY_WARMEST_READINGS = """
WITH t AS (SELECT CAST(year(date) AS INTEGER) AS year, value, station
           FROM temperature_readings WHERE value IS NOT NULL),
     m AS (SELECT year, max(value) AS v FROM t GROUP BY year)
SELECT t.year, t.value, t.station FROM t JOIN m ON t.year = m.year AND t.value = m.v
"""

MONTHLY_WARM_READINGS_1950_2014 = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_readings
FROM temperature_readings
WHERE value >= 10.0 AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""

MONTHLY_WARM_STATIONS_1950_2014 = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT station) AS n_stations
FROM temperature_readings
WHERE value >= 10.0 AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""

MONTHLY_WARM_COUNTS_ALL_YEARS = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_readings, count(DISTINCT station) AS n_stations
FROM temperature_readings WHERE value >= 10.0
GROUP BY 1, 2
"""

STATION_MONTHLY_MEAN_1960_2014 = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS avg_temp
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2, 3
"""

STATION_MONTHLY_MEAN_ALL_YEARS = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS avg_temp
FROM temperature_readings
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
"""

STATION_PEAK_PAIRS = """
WITH daily AS (
    SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS total
    FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2),
p AS (SELECT station, CAST(max(total) AS DOUBLE) AS max_daily_precip FROM daily GROUP BY 1),
t AS (SELECT station, max(value) AS max_temp FROM temperature_readings
      WHERE value IS NOT NULL GROUP BY 1)
SELECT p.station, p.max_daily_precip, t.max_temp FROM p JOIN t ON p.station = t.station
"""

STATION_SCREENING_25_30_100_200 = f"""
SELECT * FROM ({STATION_PEAK_PAIRS}) pairs
WHERE max_temp BETWEEN 25.0 AND 30.0 AND max_daily_precip BETWEEN 100.0 AND 200.0
"""

SCREENING_BAND_SWEEP = f"""
WITH pairs AS ({STATION_PEAK_PAIRS}),
tb AS (SELECT * FROM (VALUES (20.0, 25.0), (25.0, 30.0), (30.0, 35.0)) v(temp_low, temp_high)),
pb AS (SELECT * FROM (VALUES (50.0, 100.0), (100.0, 200.0), (200.0, 400.0)) v(precip_low, precip_high))
SELECT CAST(tb.temp_low AS DOUBLE) AS temp_low, CAST(tb.temp_high AS DOUBLE) AS temp_high,
       CAST(pb.precip_low AS DOUBLE) AS precip_low, CAST(pb.precip_high AS DOUBLE) AS precip_high,
       (SELECT count(*) FROM pairs
        WHERE max_temp BETWEEN tb.temp_low AND tb.temp_high
          AND max_daily_precip BETWEEN pb.precip_low AND pb.precip_high) AS n_stations
FROM tb CROSS JOIN pb
"""

REGION_MONTHLY_PRECIP_LINDMARK = """
WITH members AS (SELECT DISTINCT station FROM region_stations WHERE region = 'Lindmark'),
totals AS (
    SELECT station, year(date) AS y, month(date) AS m, sum(CAST(value AS DECIMAL(18,6))) AS total
    FROM precipitation_readings
    WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
      AND station IN (SELECT station FROM members)
    GROUP BY 1, 2, 3)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_precip
FROM totals GROUP BY 1, 2
"""

REGION_MONTHLY_PRECIP_LINDMARK_INNER_JOIN = """
WITH listing AS (SELECT station FROM region_stations WHERE region = 'Lindmark'),
totals AS (
    SELECT r.station, year(r.date) AS y, month(r.date) AS m,
           sum(CAST(r.value AS DECIMAL(18,6))) AS total
    FROM precipitation_readings r JOIN listing l ON r.station = l.station
    WHERE r.value IS NOT NULL AND r.date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
    GROUP BY 1, 2, 3)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_precip
FROM totals GROUP BY 1, 2
"""

REGION_MONTHLY_PRECIP_ALL_REGIONS = """
WITH pairs AS (SELECT DISTINCT region, station FROM region_stations),
totals AS (
    SELECT station, year(date) AS y, month(date) AS m, sum(CAST(value AS DECIMAL(18,6))) AS total
    FROM precipitation_readings
    WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
    GROUP BY 1, 2, 3)
SELECT p.region, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_precip, count(*) AS n_stations
FROM totals t JOIN pairs p ON t.station = p.station
GROUP BY 1, 2, 3
"""

REGION_YEARLY_PRECIP_LINDMARK = """
WITH members AS (SELECT DISTINCT station FROM region_stations WHERE region = 'Lindmark'),
totals AS (
    SELECT station, year(date) AS y, sum(CAST(value AS DECIMAL(18,6))) AS total
    FROM precipitation_readings
    WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
      AND station IN (SELECT station FROM members)
    GROUP BY 1, 2)
SELECT CAST(y AS INTEGER) AS year, CAST(sum(total) AS DOUBLE) / count(*) AS avg_precip,
       count(*) AS n_stations
FROM totals GROUP BY 1
"""

REGION_MONTHLY_MEAN_TEMPERATURE_LINDMARK = """
WITH members AS (SELECT DISTINCT station FROM region_stations WHERE region = 'Lindmark'),
means AS (
    SELECT station, year(date) AS y, month(date) AS m,
           CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS station_mean
    FROM temperature_readings
    WHERE value IS NOT NULL AND station IN (SELECT station FROM members)
    GROUP BY 1, 2, 3)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, avg(station_mean) AS avg_temp,
       count(*) AS n_stations
FROM means GROUP BY 1, 2
"""

STATION_YEARLY_EXTREMES = """
SELECT station, CAST(year(date) AS INTEGER) AS year, max(value) AS max_temp, min(value) AS min_temp,
       count(*) AS n_valid
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""

STATION_DAILY_TEMPERATURE_RANGE = """
SELECT station, date, min(value) AS min_temp, max(value) AS max_temp,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_temp, count(*) AS n_valid
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_WARM_READING_SHARE = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_valid, count(*) FILTER (WHERE value >= 10.0) AS n_warm,
       CAST(count(*) FILTER (WHERE value >= 10.0) AS DOUBLE) / count(*) AS share
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""

STATION_MONTH_TEMPERATURE_ANOMALY = """
WITH monthly AS (
    SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_temp
    FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3),
normals AS (SELECT station, month, avg(avg_temp) AS normal_temp, count(*) AS n_years
            FROM monthly GROUP BY 1, 2)
SELECT m.station, m.year, m.month, m.avg_temp, n.normal_temp, m.avg_temp - n.normal_temp AS anomaly,
       n.n_years
FROM monthly m JOIN normals n ON m.station = n.station AND m.month = n.month
"""

STATION_READING_COVERAGE = """
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_readings, count(value) AS n_valid,
       count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
FROM temperature_readings GROUP BY 1, 2
"""

READING_CALENDAR_KEYS = """
SELECT station, date, time, value, quality, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour
FROM temperature_readings
"""

STATION_MAX_TEMPERATURE = """
SELECT station, max(value) AS max_temp FROM temperature_readings
WHERE value IS NOT NULL GROUP BY 1
"""

STATION_DAILY_PRECIPITATION = """
SELECT station, date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_precip,
       count(*) AS n_readings
FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""

LONGEST_DRY_AND_WARM_SPELLS = """
WITH days AS (
    SELECT 'dry' AS kind, station, date FROM precipitation_readings WHERE value IS NOT NULL
    GROUP BY station, date HAVING sum(CAST(value AS DECIMAL(18,6))) < 1.0
    UNION ALL SELECT DISTINCT 'warm', station, date FROM temperature_readings WHERE value >= 10.0),
starts AS (
    SELECT *, CASE WHEN lag(date) OVER w = date - 1 THEN 0 ELSE 1 END AS new
    FROM days WINDOW w AS (PARTITION BY kind, station ORDER BY date)),
runs AS (
    SELECT *, sum(new) OVER (PARTITION BY kind, station ORDER BY date) AS run FROM starts),
spells AS (
    SELECT kind, station, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days
    FROM runs GROUP BY kind, station, run)
SELECT kind, station, CAST(year(last_date) AS INTEGER) AS year, first_date, last_date, days FROM spells
QUALIFY row_number() OVER (PARTITION BY kind, station, year(last_date) ORDER BY days DESC, first_date) = 1
"""

STATION_MAX_DAILY_PRECIPITATION = """
WITH daily AS (
    SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS total
    FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY total DESC, date) AS rn
           FROM daily)
SELECT station, CAST(total AS DOUBLE) AS max_daily_precip, date AS wettest_date
FROM ranked WHERE rn = 1
"""

STATION_TOTAL_PRECIPITATION = """
SELECT station, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total_precip
FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1
"""

STATION_MONTHLY_PRECIPITATION_1993_2016 = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS monthly_precip
FROM precipitation_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
GROUP BY 1, 2, 3
"""

STATION_TOP_3_WET_DAYS = """
WITH daily AS (
    SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS total
    FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY total DESC, date) AS rank
           FROM daily)
SELECT station, CAST(rank AS INTEGER) AS rank, date, CAST(total AS DOUBLE) AS daily_precip
FROM ranked WHERE rank <= 3
"""

YEARLY_WETTEST_STATION_DAYS = """
WITH daily AS (
    SELECT CAST(year(date) AS INTEGER) AS year, date, station,
           sum(CAST(value AS DECIMAL(18,6))) AS total
    FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3),
wettest AS (SELECT year, max(total) AS total FROM daily GROUP BY 1)
SELECT d.year, d.date, d.station, CAST(d.total AS DOUBLE) AS daily_precip
FROM daily d JOIN wettest w ON d.year = w.year AND d.total = w.total
"""

TOP_1000_STATION_MONTHLY_MEANS = f"""
SELECT * FROM ({STATION_MONTHLY_MEAN_1960_2014}) means
ORDER BY avg_temp DESC, year, month, station LIMIT 1000
"""

SAMPLE_10_PERCENT_SEED_42 = """
SELECT station, date, time, value, quality FROM temperature_readings
WHERE substr(md5(concat_ws('|', '42', CAST(station AS VARCHAR), CAST(date AS VARCHAR), time)), 1, 8)
      < '1999999a'
"""

PARSED_STATION_LIST = f"""
WITH {STATIONS_CTE}
SELECT station, name, latitude, longitude FROM stations
"""

STATION_LIST_CONFLICTS = f"""
WITH {STATIONS_CTE}
SELECT station, count(*) AS n_lines, count(DISTINCT (latitude, longitude)) AS n_positions,
       min(line_no) AS first_line_no
FROM usable_station_lines WHERE station IS NOT NULL
GROUP BY station HAVING count(*) >= 2
"""

STATION_DISTANCES_FROM_POINT = f"""
WITH {STATIONS_CTE}
SELECT station, latitude, longitude, {_km('latitude', 'longitude', '58.4274', '14.826')} AS km
FROM stations
"""

STATION_DISTANCE_WEIGHTS_FROM_POINT = f"""
WITH {STATIONS_CTE}, d AS (
    SELECT station, {_km('latitude', 'longitude', '58.4274', '14.826')} AS km FROM stations)
SELECT station, km, exp(-pow(km / 50.0, 2)) AS weight FROM d
"""

STATIONS_WITHIN_100_KM = f"""
WITH {STATIONS_CTE}, d AS (
    SELECT station, {_km('latitude', 'longitude', '58.4274', '14.826')} AS km FROM stations),
counts AS (SELECT station, count(*) AS n FROM temperature_readings GROUP BY 1)
SELECT d.station, d.km, coalesce(counts.n, 0) AS n_readings
FROM d LEFT JOIN counts ON d.station = counts.station
WHERE d.km <= 100.0
"""

NEAREST_5_STATIONS = f"""
WITH {STATIONS_CTE}, pairs AS (
    SELECT t.target_id, s.station,
           {_km('s.latitude', 's.longitude', 't.target_lat', 't.target_lon')} AS km
    FROM prediction_targets t CROSS JOIN stations s),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY km, station) AS rank
           FROM pairs)
SELECT target_id, CAST(rank AS INTEGER) AS rank, station, km FROM ranked WHERE rank <= 5
"""

READINGS_WITH_COORDINATES = f"""
WITH {STATIONS_CTE}
SELECT r.station, r.date, r.time, r.value, r.quality, s.latitude, s.longitude
FROM temperature_readings r JOIN stations s ON r.station = s.station
"""

NEIGHBOUR_TEMPERATURES_100_KM = f"""
WITH {STATIONS_CTE},
r AS (
    SELECT t.station, t.date, t.time, any_value(s.latitude) AS lat, any_value(s.longitude) AS lon,
           CAST(sum(CAST(t.value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS value
    FROM temperature_readings t JOIN stations s ON t.station = s.station
    WHERE t.value IS NOT NULL AND t.time IS NOT NULL GROUP BY 1, 2, 3),
pairs AS (
    SELECT a.station, a.date, a.time, a.value, b.value AS other, {_km('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
    FROM r a JOIN r b ON a.date = b.date AND a.time = b.time AND a.station <> b.station)
SELECT station, date, time, value,
       sum(exp(-pow(km / 50, 2)) * other) / sum(exp(-pow(km / 50, 2))) AS expected, count(*) AS n_neighbours
FROM pairs WHERE km <= 100 GROUP BY 1, 2, 3, 4
"""

MONTHLY_CLIMATE_MAPS_100_KM = f"""
WITH {STATIONS_CTE},
months AS (
    SELECT 'temperature' AS measure, station, year(date) AS year, month(date) AS month, avg(value) AS monthly
    FROM temperature_readings WHERE value IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'precipitation', station, year(date), month(date), sum(value)
    FROM precipitation_readings WHERE value IS NOT NULL GROUP BY ALL),
points AS (SELECT 55.5 + i * 0.5::DOUBLE AS lat, 11 + j * 0.5::DOUBLE AS lon FROM range(28) a(i), range(27) b(j)),
near AS (
    SELECT lat, lon, station, {_km('s.latitude', 's.longitude', 'p.lat', 'p.lon')} AS km FROM points p, stations s)
SELECT measure, lat, lon, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       round(sum(exp(-pow(km / 50, 2)) * monthly) / sum(exp(-pow(km / 50, 2))), 9) AS value, count(*) AS n_stations
FROM near JOIN months USING (station) WHERE km <= 100 GROUP BY 1, 2, 3, 4, 5
"""

HOURLY_TEMPERATURES_12_HOUR_GAPS = """
WITH r AS (
    SELECT station, date_diff('day', DATE '0001-01-01', date) * 86400 + CAST(substr(time, 1, 2) AS BIGINT) * 3600
               + CAST(substr(time, 4, 2) AS BIGINT) * 60 + CAST(substr(time, 7, 2) AS BIGINT) AS t,
           CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS v
    FROM temperature_readings
    WHERE value IS NOT NULL AND date IS NOT NULL
      AND regexp_full_match(time, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]')
    GROUP BY 1, 2),
pairs AS (SELECT *, lead(t) OVER w AS t2, lead(v) OVER w AS v2 FROM r WINDOW w AS (PARTITION BY station ORDER BY t)),
hours AS (
    SELECT station, t, v, t2, v2, unnest(range(t - t % 3600, if(t2 - t <= 43200, t2, t + 1), 3600)) AS h FROM pairs)
SELECT station, DATE '0001-01-01' + CAST(floor(h / 86400) AS INTEGER) AS date,
       CAST((h % 86400) / 3600 AS INTEGER) AS hour,
       CASE WHEN h = t THEN v ELSE round(v + (v2 - v) / (t2 - t) * (h - t), 9) END AS value, h <> t AS filled
FROM hours WHERE h >= t
"""

READINGS_OF_UNKNOWN_STATIONS = f"""
WITH {STATIONS_CTE}, tagged AS (
    SELECT 'temperature' AS source, station, date FROM temperature_readings
    UNION ALL
    SELECT 'precipitation' AS source, station, date FROM precipitation_readings)
SELECT source, station, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM tagged WHERE station NOT IN (SELECT station FROM stations)
GROUP BY 1, 2
"""

REPEATED_READINGS = """
WITH tagged AS (
    SELECT 'temperature' AS source, * FROM temperature_readings
    UNION ALL
    SELECT 'precipitation' AS source, * FROM precipitation_readings)
SELECT source, station, date, time, value, quality, count(*) AS copies
FROM tagged GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_READINGS = """
WITH tagged AS (
    SELECT 'temperature' AS source, * FROM temperature_readings
    UNION ALL
    SELECT 'precipitation' AS source, * FROM precipitation_readings)
SELECT source, station, date, time, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM tagged WHERE time IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) >= 2
"""

REGION_STATION_LIST = """
SELECT region, station, count(*) AS n_listed FROM region_stations GROUP BY 1, 2
"""

REGION_LIST_PROBLEMS = f"""
WITH {STATIONS_CTE},
pairs AS (SELECT region, station, count(*) AS n_listed FROM region_stations GROUP BY 1, 2),
shared AS (SELECT station, count(*) AS n_regions FROM pairs GROUP BY 1)
SELECT p.region, p.station, p.n_listed, p.station IN (SELECT station FROM stations) AS known,
       s.n_regions
FROM pairs p JOIN shared s ON p.station = s.station
WHERE p.n_listed > 1 OR p.station NOT IN (SELECT station FROM stations) OR s.n_regions > 1
"""

HOUR_WEIGHTS_CIRCULAR_12 = f"""
WITH h AS (SELECT station, date, time, {CLOCK_HOUR} AS hour FROM temperature_readings)
SELECT station, date, time, hour, {_hour_gap_circular('hour', '12')} AS gap,
       exp(-pow({_hour_gap_circular('hour', '12')} / 2.0, 2)) AS weight
FROM h
"""

HOUR_WEIGHTS_FORWARD_12 = f"""
WITH h AS (SELECT station, date, time, {CLOCK_HOUR} AS hour FROM temperature_readings)
SELECT station, date, time, hour, {_hour_gap_forward('hour', '12')} AS gap,
       exp(-pow({_hour_gap_forward('hour', '12')} / 2.0, 2)) AS weight
FROM h
"""


def _date_weights(gap: str) -> str:
    return f"""
SELECT station, date, CAST({gap} AS INTEGER) AS gap, exp(-pow({gap} / 7.0, 2)) AS weight
FROM temperature_readings
"""


DATE_WEIGHTS_CIRCULAR_2010_06_04 = _date_weights(_season_gap("date", "DATE '2010-06-04'"))
DATE_WEIGHTS_MONTH31_2013_07_04 = _date_weights(_month31_gap("date", "DATE '2013-07-04'"))
DATE_WEIGHTS_LEAP_YEAR_2013_07_04 = _date_weights(_leap_year_gap("date", "DATE '2013-07-04'"))
DATE_WEIGHTS_ELAPSED_1990_07_04 = _date_weights("abs(date - DATE '1990-07-04')")


def _reading_lines_sql(prefix: str, with_kind: bool = False) -> str:
    """Valid lines of delivered files whose name starts with ``prefix``."""
    kind = (
        "CASE WHEN starts_with(file, 'temperature-') THEN 'temperature' "
        "ELSE 'precipitation' END AS kind, "
        if with_kind
        else ""
    )
    where = (
        "(starts_with(file, 'temperature-') OR starts_with(file, 'precipitation-'))"
        if with_kind
        else f"starts_with(file, '{prefix}')"
    )
    return rf"""
WITH cleaned AS (
    SELECT file, line_no,
           string_split(regexp_replace(regexp_replace(line, '\A\x{{FEFF}}', ''), '\r\z', ''), ';') AS f
    FROM reading_lines WHERE {where}),
fields AS (
    SELECT file, line_no, len(f) AS n, trim(f[1]) AS s, trim(f[2]) AS d, trim(f[3]) AS t,
           trim(f[4]) AS v, trim(f[5]) AS q
    FROM cleaned)
SELECT {kind}file, line_no, TRY_CAST(s AS BIGINT) AS station,
       CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS date, t AS time,
       TRY_CAST(v AS DOUBLE) AS value, CASE WHEN q <> '' THEN q END AS quality
FROM fields
WHERE n = 5
  AND regexp_full_match(s, '[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
  AND regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(t, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')
"""


VALID_TEMPERATURE_FILE_LINES = _reading_lines_sql("temperature-")
VALID_PRECIPITATION_FILE_LINES = _reading_lines_sql("precipitation-")
VALID_READING_FILE_LINES = _reading_lines_sql("", with_kind=True)

_CLIMATE_REPORTS = [
    ("yearly_extremes_report", YEARLY_EXTREMES_1950_2014, "year, 0, 0", ["max_temp", "min_temp"]),
    ("monthly_warm_readings_report", MONTHLY_WARM_READINGS_1950_2014, "year, month, 0", ["n_readings"]),
    ("monthly_warm_stations_report", MONTHLY_WARM_STATIONS_1950_2014, "year, month, 0", ["n_stations"]),
    ("station_monthly_mean_report", STATION_MONTHLY_MEAN_1960_2014, "year, month, station", ["avg_temp"]),
    ("station_screening_report", STATION_SCREENING_25_30_100_200, "0, 0, station", ["max_daily_precip", "max_temp"]),
    ("regional_monthly_precip_report", REGION_MONTHLY_PRECIP_LINDMARK, "year, month, 0", ["avg_precip"]),
]

CLIMATE_REPORTS_WITH_DELIVERED_FILES = f"""
WITH temperature_readings AS (
    SELECT station, date, time, value, quality FROM main.temperature_readings
    UNION ALL SELECT station, date, time, value, quality FROM ({VALID_TEMPERATURE_FILE_LINES})),
precipitation_readings AS (
    SELECT station, date, time, value, quality FROM main.precipitation_readings
    UNION ALL SELECT station, date, time, value, quality FROM ({VALID_PRECIPITATION_FILE_LINES})),
found(report, measure, year, month, station, value) AS (
""" + "UNION ALL\n".join(
    f"SELECT '{name}', '{measure}', {keys}, CAST({measure} AS DOUBLE) FROM ({rows})\n"
    for name, rows, keys, measures in _CLIMATE_REPORTS
    for measure in measures
) + """)
SELECT report, measure, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(station AS BIGINT) AS station, value FROM found
"""


def _kernel_forecast(
    targets: str,
    combine: str,
    h_date: float,
    date_gap,
    hour_gap,
    sample: bool = False,
) -> str:
    """Nadaraya-Watson forecast written directly: every history row, every target."""
    sample_filter = (
        "AND substr(md5(concat_ws('|', '42', CAST(r.station AS VARCHAR), "
        "CAST(r.date AS VARCHAR), r.time)), 1, 8) < '1999999a'"
        if sample
        else ""
    )
    dist = f"exp(-pow({_km('s.latitude', 's.longitude', 't.target_lat', 't.target_lon')} / 50.0, 2))"
    day = f"exp(-pow({date_gap('r.date', 't.target_date')} / {h_date}, 2))"
    hour = f"exp(-pow({hour_gap('r.hour', 't.target_hour')} / 2.0, 2))"
    op = " + " if combine == "sum" else " * "
    return f"""
WITH {STATIONS_CTE},
targets AS ({targets}),
history AS (
    SELECT r.station, r.date, r.value, {CLOCK_HOUR.replace('time', 'r.time')} AS hour
    FROM temperature_readings r
    WHERE r.value IS NOT NULL AND r.time IS NOT NULL {sample_filter}),
weighted AS (
    SELECT t.target_id, ({dist}{op}{day}{op}{hour}) AS w, r.value
    FROM targets t
    JOIN history r ON r.date <= t.target_date AND r.hour IS NOT NULL
    JOIN stations s ON s.station = r.station),
sums AS (SELECT target_id, sum(w * value) AS num, sum(w) AS den FROM weighted GROUP BY 1)
SELECT t.target_id, t.target_hour, sums.num / NULLIF(sums.den, 0) AS prediction
FROM targets t LEFT JOIN sums ON t.target_id = sums.target_id
"""


def _hour_targets(lat: float, lon: float, date: str, hours: list[int]) -> str:
    rows = ", ".join(
        f"({i}, {lat}, {lon}, DATE '{date}', {h})" for i, h in enumerate(hours)
    )
    return (
        "SELECT * FROM (VALUES "
        + rows
        + ") v(target_id, target_lat, target_lon, target_date, target_hour)"
    )


def _hour_report(sql: str) -> str:
    return f"SELECT target_hour, prediction FROM ({sql}) f"


_SUM_HOURS = [24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]
_ZERO_HOURS = [0, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]

KERNEL_FORECAST_SUM_58_4274_14_826_2010_06_04 = _hour_report(
    _kernel_forecast(
        _hour_targets(58.4274, 14.826, "2010-06-04", _SUM_HOURS),
        "sum", 7.0, _season_gap, _hour_gap_circular,
    )
)

KERNEL_FORECAST_PRODUCT_59_3293_18_0686_2010_10_17 = _hour_report(
    _kernel_forecast(
        _hour_targets(59.3293, 18.0686, "2010-10-17", _ZERO_HOURS),
        "product", 3.0, _season_gap, _hour_gap_circular,
    )
)

KERNEL_FORECAST_MONTH31_SAMPLED_2013_07_04 = _hour_report(
    _kernel_forecast(
        _hour_targets(58.4274, 14.826, "2013-07-04", [24, 22]),
        "sum", 7.0, _month31_gap, _hour_gap_circular, sample=True,
    )
)

KERNEL_FORECAST_FORWARD_SAMPLED_2013_07_04 = _hour_report(
    _kernel_forecast(
        _hour_targets(58.4274, 14.826, "2013-07-04", _ZERO_HOURS),
        "sum", 7.0, _leap_year_gap, _hour_gap_forward, sample=True,
    )
)

_TARGETS_TABLE = (
    "SELECT target_id, target_lat, target_lon, target_date, target_hour FROM prediction_targets"
)

KERNEL_FORECAST_TARGETS_SUM = (
    "SELECT target_id, prediction FROM ("
    + _kernel_forecast(_TARGETS_TABLE, "sum", 7.0, _season_gap, _hour_gap_circular)
    + ") f"
)

KERNEL_FORECAST_TARGETS_PRODUCT = (
    "SELECT target_id, prediction FROM ("
    + _kernel_forecast(_TARGETS_TABLE, "product", 3.0, _season_gap, _hour_gap_circular)
    + ") f"
)

_GRID_TARGETS = (
    "SELECT i * 27 + j AS target_id, CAST(55.5 + 0.5 * i AS DOUBLE) AS target_lat, "
    "CAST(11.0 + 0.5 * j AS DOUBLE) AS target_lon, "
    "DATE '2010-06-04' AS target_date, 12 AS target_hour "
    "FROM range(28) a(i) CROSS JOIN range(27) b(j)"
)

KERNEL_FORECAST_GRID_2010_06_04_12H = (
    "SELECT round(t.target_lat, 6) AS lat, round(t.target_lon, 6) AS lon, f.prediction FROM ("
    + _kernel_forecast(_GRID_TARGETS, "sum", 7.0, _season_gap, _hour_gap_circular)
    + ") f JOIN ("
    + _GRID_TARGETS
    + ") t ON f.target_id = t.target_id"
)

KERNEL_WEIGHT_PROFILE_1990_07_04_22H = f"""
WITH {STATIONS_CTE},
history AS (
    SELECT r.station, r.date, {CLOCK_HOUR.replace('time', 'r.time')} AS hour,
           {_km('s.latitude', 's.longitude', '58.4274', '14.826')} AS km
    FROM temperature_readings r JOIN stations s ON r.station = s.station
    WHERE r.value IS NOT NULL AND r.time IS NOT NULL AND r.date <= DATE '1990-07-04'),
h AS (SELECT * FROM history WHERE hour IS NOT NULL),
rows AS (
    SELECT 'distance' AS dimension, CAST(floor(km / 10) * 10 AS INTEGER) AS gap_bucket,
           exp(-pow(km / 50.0, 2)) AS w FROM h
    UNION ALL
    SELECT 'hour', {_hour_gap_circular('hour', '22')},
           exp(-pow({_hour_gap_circular('hour', '22')} / 2.0, 2)) FROM h
    UNION ALL
    SELECT 'day', {_season_gap('date', "DATE '1990-07-04'")},
           exp(-pow({_season_gap('date', "DATE '1990-07-04'")} / 7.0, 2)) FROM h)
SELECT dimension, CAST(gap_bucket AS INTEGER) AS gap_bucket, count(*) AS n_readings,
       avg(w) AS avg_weight
FROM rows GROUP BY 1, 2
"""


STATION_SEASONAL_NORMALS_7_DAYS = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2000-01-01', DATE '2000-12-31', INTERVAL 1 DAY) t(d)
), totals AS (
  SELECT station, make_date(2000, month(date), day(date)) AS read_on, sum(value) AS total, count(*) AS n
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY ALL
), weighted AS (
  SELECT station, day, total, n, exp(-pow({_season_gap("read_on", "day")} / 7.0, 2)) AS w FROM totals, days
)
SELECT station, CAST(month(day) AS INT) AS month, CAST(day(day) AS INT) AS day,
  sum(w * total) / sum(w * n) AS normal_temp, sum(w * n) AS weight
FROM weighted GROUP BY station, weighted.day
"""

REGION_WARMING_TREND = """
WITH means AS (
  SELECT station, year(date) AS y, month(date) AS m, avg(value) AS v
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT station, v - avg(v) OVER same AS dv, y - avg(y) OVER same AS dt, count(*) OVER same AS years
  FROM means WINDOW same AS (PARTITION BY station, m)
)
SELECT region, 10 * sum(dv * dt) / sum(dt * dt) AS trend_per_decade,
  count(DISTINCT station) AS n_stations, count(*) AS n_months
FROM gaps JOIN (SELECT DISTINCT region, station FROM region_stations) USING (station)
WHERE years > 1 GROUP BY region
"""

CLEAN_READING_HISTORY = """
SELECT source, station, date, time, min(value) AS value, max(quality) AS quality, count(*) AS copies
FROM (
  SELECT 'temperature' AS source, * FROM temperature_readings
  UNION ALL SELECT 'precipitation', * FROM precipitation_readings
)
WHERE time IS NOT NULL AND value IS NOT NULL
GROUP BY source, station, date, time HAVING min(value) = max(value)
"""
