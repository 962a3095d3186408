"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant runs over views named after the input tables.  The tests compare the Spark
jobs with these statements; they are a specification, not an execution path.
"""

# Shared prelude: codes resolved to areas, daily PCR counts, census population, panel.
_PANEL_CTES = r"""
codes AS (
  SELECT c.iso_code, a.area_id, a.area_name, a.region_id, a.region_name
  FROM area_codes c JOIN areas a USING (area_name)),
daily AS (
  SELECT k.area_id, k.area_name, k.region_id, k.region_name,
         CAST(strptime(r.report_date, '%Y-%m-%d') AS DATE) AS date,
         CAST(coalesce(sum(r.{value}), 0) AS BIGINT) AS cases_new
  FROM case_reports r JOIN codes k USING (iso_code)
  GROUP BY ALL),
pop AS (
  SELECT area_id, min(population) AS population FROM (
    SELECT CAST(regexp_extract(trim(place), '^([0-9]+)', 1) AS BIGINT) AS area_id,
           CAST(replace(total, '.', '') AS BIGINT) AS population
    FROM area_census
    WHERE sex = 'Total' AND period = 2019 AND trim(place) <> 'Total'
      AND regexp_full_match(replace(total, '.', ''), '[0-9]+')
      AND regexp_matches(trim(place), '^[0-9]+'))
  GROUP BY area_id HAVING min(population) = max(population)),
win AS (
  SELECT d.*, p.population,
    CAST(sum(cases_new) OVER (PARTITION BY area_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cases_acc,
    count(*) OVER w7 AS n7, sum(cases_new) OVER w7 AS s7,
    count(*) OVER w14 AS n14, sum(cases_new) OVER w14 AS s14
  FROM daily d JOIN pop p USING (area_id)
  WINDOW w7 AS (PARTITION BY area_id ORDER BY date ROWS 6 PRECEDING),
         w14 AS (PARTITION BY area_id ORDER BY date ROWS 13 PRECEDING)),
lagged AS (SELECT *, lag(cases_acc) OVER (PARTITION BY area_id ORDER BY date) AS prev FROM win),
panel AS (
  SELECT area_id, area_name, region_id, region_name, date, cases_new, cases_acc,
    CASE WHEN prev IS NULL THEN 0.0
         WHEN prev = 0 AND cases_acc = 0 THEN 0.0
         WHEN prev = 0 AND cases_acc > 0 THEN 'Infinity'::DOUBLE
         WHEN prev = 0 THEN '-Infinity'::DOUBLE
         ELSE (cases_acc::DOUBLE / prev - 1) * 100 END AS cases_growth_pct,
    CASE WHEN population = 0 THEN NULL WHEN n7 < 7 THEN 0
         ELSE CAST(round_even(s7::DOUBLE / population * 100000, 0) AS BIGINT) END AS incidence_7,
    CASE WHEN population = 0 THEN NULL WHEN n14 < 14 THEN 0
         ELSE CAST(round_even(s14::DOUBLE / population * 100000, 0) AS BIGINT) END AS incidence_14,
    population
  FROM lagged)
"""


def panel_ctes(value: str = "cases_new_pcr") -> str:
    return _PANEL_CTES.replace("{value}", value)


AREA_INCIDENCE_SQL = "WITH " + panel_ctes() + """
SELECT area_id, area_name, region_id, region_name, date, cases_new, cases_acc,
       cases_growth_pct, incidence_7, incidence_14 FROM panel"""

# Codes resolved to areas and the consolidated feed with all six counts.
_FEED_CTES = r"""
codes AS (
  SELECT c.iso_code, a.area_id, a.area_name, a.region_id, a.region_name
  FROM area_codes c JOIN areas a USING (area_name)),
feed AS (
  SELECT r.*, k.area_id, k.area_name, k.region_id, k.region_name,
         CAST(strptime(r.report_date, '%Y-%m-%d') AS DATE) AS date
  FROM case_reports r JOIN codes k USING (iso_code)),
cons AS (
  SELECT area_id, date,
    CAST(coalesce(sum(cases_new), 0) AS BIGINT) AS cases_new,
    CAST(coalesce(sum(cases_new_pcr), 0) AS BIGINT) AS cases_new_pcr,
    CAST(coalesce(sum(cases_new_ac), 0) AS BIGINT) AS cases_new_ac,
    CAST(coalesce(sum(cases_new_ag), 0) AS BIGINT) AS cases_new_ag,
    CAST(coalesce(sum(cases_new_elisa), 0) AS BIGINT) AS cases_new_elisa,
    CAST(coalesce(sum(cases_new_unk), 0) AS BIGINT) AS cases_new_unk,
    count(cases_new_ag) AS ag_rows
  FROM feed GROUP BY area_id, date)
"""


def _week(c: str) -> str:
    return f"CAST({c} + CAST((7 - isodow({c})) % 7 AS INTEGER) AS DATE)"


READ_CASE_REPORTS_SQL = """
SELECT iso_code, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS date, cases_new, cases_new_pcr,
       cases_new_ac, cases_new_ag, cases_new_elisa, cases_new_unk FROM case_reports"""

DECODE_AREA_CODES_SQL = """
SELECT c.iso_code, a.area_id, c.area_name, a.region_id, a.region_name
FROM area_codes c JOIN areas a USING (area_name)"""

CONSOLIDATE_CODES_SQL = "WITH " + _FEED_CTES + """
SELECT area_id, date, cases_new, cases_new_pcr, cases_new_ac, cases_new_ag, cases_new_elisa, cases_new_unk FROM cons"""

CENSUS_POPULATION_SQL = "WITH " + panel_ctes() + " SELECT area_id, population FROM pop"

CENSUS_TABLE_SQL = r"""
SELECT CASE WHEN place = 'Total' THEN NULL
            ELSE TRY_CAST(nullif(regexp_extract(place, '^([0-9]+)', 1), '') AS BIGINT) END AS area_id,
       trim(regexp_replace(place, '^[0-9]+', '')) AS area_label, sex, period,
       CASE WHEN regexp_full_match(replace(total, '.', ''), '[0-9]+') THEN TRY_CAST(replace(total, '.', '') AS BIGINT) END
         AS population
FROM (SELECT DISTINCT trim(place) AS place, sex, period, total FROM area_census)"""

RUNNING_TOTAL_SQL = "WITH " + _FEED_CTES + """
SELECT area_id, date, cases_new AS value,
  CAST(sum(cases_new) OVER (PARTITION BY area_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running
FROM cons"""

GROWTH_PCT_SQL = "WITH " + _FEED_CTES + """,
r AS (SELECT area_id, date,
  CAST(sum(cases_new) OVER (PARTITION BY area_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running FROM cons),
l AS (SELECT *, lag(running) OVER (PARTITION BY area_id ORDER BY date) AS prev FROM r)
SELECT area_id, date, running,
  CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 AND running = 0 THEN 0.0
       WHEN prev = 0 AND running > 0 THEN 'Infinity'::DOUBLE WHEN prev = 0 THEN '-Infinity'::DOUBLE
       ELSE (running::DOUBLE / prev - 1) * 100 END AS growth_pct,
  coalesce(prev = 0 AND running <> 0, false) AS infinite
FROM l"""

ROLLING_SUM_SQL = "WITH " + _FEED_CTES + """
SELECT area_id, date,
  CASE WHEN count(*) OVER w7 = 7 THEN CAST(sum(cases_new_pcr) OVER w7 AS BIGINT) END AS sum_7,
  CASE WHEN count(*) OVER w14 = 14 THEN CAST(sum(cases_new_pcr) OVER w14 AS BIGINT) END AS sum_14
FROM cons
WINDOW w7 AS (PARTITION BY area_id ORDER BY date ROWS 6 PRECEDING),
       w14 AS (PARTITION BY area_id ORDER BY date ROWS 13 PRECEDING)"""

ROLLING_SUM_DAYS_SQL = "WITH " + _FEED_CTES + """
SELECT area_id, date,
  CAST(sum(cases_new_pcr) OVER (PARTITION BY area_id ORDER BY date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_7,
  CAST(sum(cases_new_pcr) OVER (PARTITION BY area_id ORDER BY date
       RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_14
FROM cons"""

ROLLING_INCIDENCE_SQL = "WITH " + panel_ctes() + """
SELECT area_id, date, population, incidence_7, incidence_14 FROM panel"""

AREA_INCIDENCE_TOTAL_SQL = "WITH " + panel_ctes("cases_new") + """
SELECT area_id, area_name, region_id, region_name, date, cases_new, cases_acc,
       cases_growth_pct, incidence_7, incidence_14 FROM panel"""

METRIC_SERIES_SQL = "WITH " + panel_ctes() + """,
long AS (
  UNPIVOT (SELECT area_id, area_name, region_id, date, cases_new::DOUBLE AS cases_new, cases_acc::DOUBLE AS cases_acc,
                  cases_growth_pct, incidence_7::DOUBLE AS incidence_7, incidence_14::DOUBLE AS incidence_14 FROM panel)
  ON cases_new, cases_acc, cases_growth_pct, incidence_7, incidence_14 INTO NAME metric VALUE value)
SELECT area_id, area_name, region_id, date, metric, value FROM long"""


def _regional_weekly(panel_filter: str = "TRUE") -> str:
    return "WITH " + panel_ctes() + f""",
p AS (SELECT * FROM panel WHERE {panel_filter}),
wk AS (SELECT region_id, {_week('date')} AS week_end,
  avg(cases_new::DOUBLE) AS cases_new, avg(cases_acc::DOUBLE) AS cases_acc, avg(cases_growth_pct) AS cases_growth_pct,
  avg(incidence_7::DOUBLE) AS incidence_7, avg(incidence_14::DOUBLE) AS incidence_14
  FROM p GROUP BY 1, 2),
names AS (SELECT region_id, min(region_name) AS region_name FROM p GROUP BY 1),
span AS (SELECT region_id, min(week_end) AS a, max(week_end) AS b FROM wk GROUP BY 1),
cal AS (SELECT region_id, CAST(unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week_end
        FROM span)
SELECT c.region_id, n.region_name, c.week_end, w.cases_new, w.cases_acc, w.cases_growth_pct, w.incidence_7,
       w.incidence_14
FROM cal c JOIN names n USING (region_id) LEFT JOIN wk w USING (region_id, week_end)"""


REGIONAL_WEEKLY_SQL = _regional_weekly()
WEEKLY_GAP_FILL_SQL = _regional_weekly(
    "NOT (region_id = 1 AND date BETWEEN DATE '2020-06-01' AND DATE '2020-06-07')"
)

WEEKLY_AREA_CASES_SQL = "WITH " + panel_ctes() + f"""
SELECT area_id, {_week('date')} AS week_end, CAST(sum(cases_new) AS BIGINT) AS cases_new, count(*) AS report_days,
       max(incidence_7) AS max_incidence_7, max(incidence_14) AS max_incidence_14,
       arg_max(cases_acc, date) AS cases_acc_end
FROM panel GROUP BY 1, 2"""

REGION_DAILY_CASES_SQL = "WITH " + panel_ctes() + """
SELECT region_id, date, count(*) AS areas, CAST(sum(cases_new) AS BIGINT) AS cases_new,
       CAST(sum(population) AS BIGINT) AS population,
       CASE WHEN sum(population) <> 0 THEN sum(cases_new)::DOUBLE / sum(population) * 100000 END AS cases_per_100k
FROM panel GROUP BY 1, 2"""

CASES_BY_TECHNIQUE_SQL = "WITH " + _FEED_CTES + f"""
SELECT area_id, {_week('date')} AS week_end, CAST(sum(cases_new) AS BIGINT) AS total,
  CAST(sum(cases_new_pcr) AS BIGINT) AS pcr, CAST(sum(cases_new_ac) AS BIGINT) AS ac,
  CAST(sum(cases_new_ag) AS BIGINT) AS ag, CAST(sum(cases_new_elisa) AS BIGINT) AS elisa,
  CAST(sum(cases_new_unk) AS BIGINT) AS unk, count(*) FILTER (WHERE ag_rows > 0) AS reported_ag,
  CASE WHEN sum(cases_new) <> 0 THEN sum(cases_new_pcr)::DOUBLE / sum(cases_new) END AS pcr_share
FROM cons GROUP BY 1, 2"""

SPLIT_FLOWS_SQL = """
SELECT trip_date AS date, origin_name, destination_name, flux, origin_name = destination_name AS internal FROM trips"""

_MOBILITY_CTES = panel_ctes() + """,
om AS (
  SELECT t.trip_date AS date, t.origin_name, t.destination_name, t.flux,
         p.incidence_7 AS origin_incidence_7, p.incidence_14 AS origin_incidence_14
  FROM trips t JOIN panel p ON p.area_name = t.origin_name AND p.date = t.trip_date
  WHERE t.origin_name <> t.destination_name),
intra AS (
  SELECT p.*, t.flux AS flux_intra FROM panel p
  JOIN trips t ON t.origin_name = p.area_name AND t.destination_name = p.area_name AND t.trip_date = p.date),
mob AS (
  SELECT i.date, i.area_id, i.area_name, i.region_id, i.region_name, i.cases_new, i.cases_acc, i.cases_growth_pct,
         i.incidence_14, i.incidence_7, i.flux_intra, o.origin_name, o.flux, o.origin_incidence_14, o.origin_incidence_7
  FROM intra i JOIN om o ON o.destination_name = i.area_name AND o.date = i.date)
"""

ORIGIN_METRICS_SQL = "WITH " + _MOBILITY_CTES + """
SELECT date, origin_name, destination_name, flux, origin_incidence_7, origin_incidence_14 FROM om"""

INTERNAL_FLUX_SQL = "WITH " + _MOBILITY_CTES + """
SELECT area_id, area_name, region_id, region_name, date, cases_new, cases_acc, cases_growth_pct, incidence_7,
       incidence_14, flux_intra FROM intra"""

MOBILITY_INCIDENCE_SQL = "WITH " + _MOBILITY_CTES + " SELECT * FROM mob"

_HOT_COLUMNS = ",\n".join(
    f"  max(CASE WHEN h.k = {k} THEN m.{src} END) AS o{k}_{dst}"
    for k in range(1, 9)
    for src, dst in (("flux", "flux"), ("origin_incidence_14", "incidence_14"), ("origin_incidence_7", "incidence_7"))
)

MOBILITY_MATRIX_HOT_SQL = "WITH " + _MOBILITY_CTES + """,
hot AS (SELECT area_name AS origin_name, row_number() OVER (ORDER BY area_name) AS k FROM areas
        WHERE area_id BETWEEN 1 AND 8)
SELECT m.date, m.area_id, m.area_name, m.region_id, m.region_name, m.cases_new, m.cases_acc, m.cases_growth_pct,
  m.incidence_14, m.incidence_7, m.flux_intra,
""" + _HOT_COLUMNS + """
FROM mob m LEFT JOIN hot h USING (origin_name)
GROUP BY ALL"""

COVERAGE_REPORT_SQL = "WITH " + _MOBILITY_CTES + """,
c AS (SELECT area_name, count(*) AS rows FROM (SELECT DISTINCT date, area_id, area_name FROM mob) GROUP BY 1)
SELECT area_name, rows, (SELECT median(rows)::DOUBLE FROM c) AS median_rows,
       rows::DOUBLE <> (SELECT median(rows)::DOUBLE FROM c) AS flagged FROM c"""

INBOUND_EXPOSURE_SQL = "WITH " + _MOBILITY_CTES + """
SELECT date, area_id, max(area_name) AS area_name, max(incidence_14) AS incidence_14, max(flux_intra) AS flux_intra,
  coalesce(sum(flux), 0.0) AS inbound_flux, count(*) AS origins,
  CASE WHEN coalesce(sum(flux), 0) <> 0 THEN sum(flux * origin_incidence_14) / sum(flux) END AS exposure_14,
  coalesce(sum(flux * origin_incidence_14 / 100000.0), 0.0) AS imported_14
FROM mob GROUP BY date, area_id"""

TOP_EXPOSURE_ORIGINS_SQL = "WITH " + _MOBILITY_CTES + """,
s AS (SELECT date, area_id, origin_name, flux, origin_incidence_14, flux * origin_incidence_14 AS score
      FROM mob WHERE flux IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY date, area_id ORDER BY score DESC, origin_name) AS rank FROM s)
SELECT date, area_id, CAST(rank AS INTEGER) AS rank, origin_name, flux, origin_incidence_14, score FROM r WHERE rank <= 3"""

_DAILY_MOBILITY_CTE = """
dm AS (
  SELECT area_id, date, coalesce(sum(internal), 0.0) AS internal, coalesce(sum(outbound), 0.0) AS outbound,
         coalesce(sum(inbound), 0.0) AS inbound
  FROM (
    SELECT origin_id AS area_id, trip_date AS date,
           CASE WHEN origin_id = destination_id THEN flux END AS internal,
           CASE WHEN origin_id <> destination_id THEN flux END AS outbound, NULL::DOUBLE AS inbound FROM trips
    UNION ALL
    SELECT destination_id, trip_date, NULL, NULL, CASE WHEN origin_id <> destination_id THEN flux END FROM trips)
  WHERE area_id IN (SELECT area_id FROM areas)
  GROUP BY 1, 2)
"""

AREA_DAILY_MOBILITY_SQL = "WITH " + _DAILY_MOBILITY_CTE + """
SELECT area_id, date, internal, outbound, inbound,
  CASE WHEN internal + outbound <> 0 THEN internal / (internal + outbound) END AS containment FROM dm"""

MOBILITY_CHANGE_VS_BASELINE_SQL = "WITH " + _DAILY_MOBILITY_CTE + """,
t AS (SELECT area_id, date, internal + outbound AS total FROM dm),
b AS (SELECT *, avg(CASE WHEN date BETWEEN DATE '2020-02-24' AND DATE '2020-03-08' THEN total END)
        OVER (PARTITION BY area_id, dayofweek(date)) AS baseline FROM t)
SELECT area_id, date, total, baseline,
  CASE WHEN baseline <> 0 THEN (total / baseline - 1) * 100 END AS change_pct FROM b"""

TRIP_ANOMALIES_SQL = "WITH " + _DAILY_MOBILITY_CTE + """,
s AS (SELECT area_id, date, inbound, avg(inbound) OVER w AS mean, stddev_pop(inbound) OVER w AS std FROM dm
      WINDOW w AS (PARTITION BY area_id, dayofweek(date)))
SELECT area_id, date, inbound, mean, std, (inbound - mean) / std AS z FROM s
WHERE std > 0 AND abs((inbound - mean) / std) > 3"""

REGION_FLOW_WEEKLY_SQL = f"""
SELECT o.region_id AS origin_region_id, d.region_id AS destination_region_id, {_week('t.trip_date')} AS week_end,
  coalesce(sum(t.flux), 0.0) AS flux, count(*) AS trip_rows,
  coalesce(sum(CASE WHEN t.origin_id = t.destination_id THEN t.flux END), 0.0) AS internal_flux
FROM trips t JOIN areas o ON o.area_id = t.origin_id JOIN areas d ON d.area_id = t.destination_id
GROUP BY 1, 2, 3"""

REGION_IMPORT_WEEKLY_SQL = "WITH " + _MOBILITY_CTES + f""",
x AS (SELECT d.region_id, {_week('om.date')} AS week_end, o.region_id AS origin_region, om.flux, om.origin_incidence_14
      FROM om JOIN areas o ON o.area_name = om.origin_name JOIN areas d ON d.area_name = om.destination_name
      WHERE om.flux IS NOT NULL AND o.region_id <> d.region_id)
SELECT region_id, week_end, sum(flux) AS inbound_flux,
  CASE WHEN sum(flux) <> 0 THEN sum(flux * origin_incidence_14) / sum(flux) END AS weighted_incidence_14,
  count(DISTINCT origin_region) AS origin_regions
FROM x GROUP BY 1, 2"""

TOP_TRIP_CORRIDORS_SQL = """
WITH p AS (SELECT origin_id, destination_id, sum(flux) AS total_flux, count(DISTINCT trip_date) AS days
           FROM trips WHERE origin_id <> destination_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY total_flux DESC NULLS LAST, origin_id, destination_id) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, origin_id, destination_id, total_flux, days FROM r WHERE rank <= 100"""

APPROX_DISTINCT_ORIGINS_SQL = """
SELECT destination_id, CAST(date_trunc('month', trip_date) AS DATE) AS month,
       count(DISTINCT origin_id)::DOUBLE AS origins_estimate
FROM trips WHERE origin_id <> destination_id GROUP BY 1, 2"""

READ_LOCALITY_SNAPSHOT_SQL = """
SELECT snapshot_date, CAST(strptime(snapshot_date, '%d/%m/%Y') AS DATE) AS snapshot_day, locality_code,
       locality_name, active, recovered, cases, deceased FROM locality_cases"""

READ_MAP_FEATURES_SQL = """
SELECT feature_id, properties.cod_ine AS cod_ine, properties.name AS name,
       json_extract_string(geometry, '$.type') AS geometry_type, geometry FROM locality_shapes"""

_LOCALITY_CTES = """
rates AS (
  SELECT c.snapshot_date, c.locality_code, p.locality_name, c.active, c.recovered, c.cases, c.deceased, p.population,
         CASE WHEN p.population <> 0 THEN c.cases::DOUBLE / p.population END AS incidence_rel,
         CASE WHEN p.population <> 0 THEN (c.cases * 100000)::DOUBLE / p.population END AS incidence_100k
  FROM locality_cases c JOIN locality_census p USING (locality_code)),
li AS (
  SELECT * FROM rates
  UNION ALL
  SELECT DISTINCT snapshot_date, '0000000000', 'Mancomunidad de Pastos Altos', 0, 0, 0, 0, 0, 0.0, 0.0 FROM rates),
feats AS (SELECT properties.cod_ine AS locality_code, feature_id, geometry FROM locality_shapes
          WHERE properties.cod_ine IS NOT NULL)
"""

LOCALITY_RATES_SQL = "WITH " + _LOCALITY_CTES + " SELECT * FROM rates"
LOCALITY_INCIDENCE_SQL = "WITH " + _LOCALITY_CTES + " SELECT * FROM li"

LOCALITY_MAP_LAYER_SQL = "WITH " + _LOCALITY_CTES + """
SELECT li.locality_code, li.locality_name, li.snapshot_date, li.cases::DOUBLE AS value, f.feature_id, f.geometry
FROM li JOIN feats f USING (locality_code)"""

LATEST_MAP_LAYER_SQL = "WITH " + _LOCALITY_CTES + """
SELECT li.locality_code, li.locality_name, li.snapshot_date, li.cases::DOUBLE AS value, f.feature_id, f.geometry
FROM li JOIN feats f USING (locality_code)
WHERE strptime(li.snapshot_date, '%d/%m/%Y') = (SELECT max(strptime(snapshot_date, '%d/%m/%Y')) FROM locality_cases)"""

LATEST_LOCALITY_INCIDENCE_SQL = "WITH " + _LOCALITY_CTES + """,
d AS (SELECT DISTINCT *, strptime(snapshot_date, '%d/%m/%Y') AS day FROM rates),
r AS (SELECT *, row_number() OVER (PARTITION BY locality_code ORDER BY day DESC, cases DESC, deceased DESC,
        snapshot_date DESC, locality_name DESC, active DESC NULLS LAST, recovered DESC) AS rn FROM d)
SELECT snapshot_date, locality_code, locality_name, active, recovered, cases, deceased, population, incidence_rel,
       incidence_100k FROM r WHERE rn = 1"""

LOCALITY_WEEKLY_NEW_CASES_SQL = "WITH " + _LOCALITY_CTES + """,
d AS (SELECT locality_code, CAST(strptime(snapshot_date, '%d/%m/%Y') AS DATE) AS snapshot_day,
             arg_max(cases, (cases, deceased)) AS cases, arg_max(deceased, (cases, deceased)) AS deceased,
             max(population) AS population
      FROM rates GROUP BY 1, 2),
l AS (SELECT *, cases - lag(cases) OVER w AS new_cases, deceased - lag(deceased) OVER w AS new_deceased FROM d
      WINDOW w AS (PARTITION BY locality_code ORDER BY snapshot_day))
SELECT locality_code, snapshot_day, population, new_cases, new_deceased,
  CASE WHEN population <> 0 THEN (new_cases * 100000)::DOUBLE / population END AS new_per_100k FROM l"""

LOCALITY_NAME_MISMATCH_SQL = """
WITH p AS (SELECT locality_code, locality_name AS feed_name, count(*) AS rows FROM locality_cases GROUP BY 1, 2)
SELECT p.locality_code, p.feed_name, c.locality_name AS census_name, p.rows,
  CASE WHEN lower(trim(p.feed_name)) = lower(trim(c.locality_name)) THEN 'case_or_blank'
       WHEN strip_accents(lower(trim(p.feed_name))) = strip_accents(lower(trim(c.locality_name))) THEN 'accent'
       ELSE 'other' END AS kind
FROM p JOIN locality_census c USING (locality_code) WHERE p.feed_name <> c.locality_name"""

MAP_COVERAGE_SQL = """
WITH u AS (
  SELECT locality_code, true AS c, false AS k, 0 AS n, 0 AS g FROM locality_census
  UNION ALL SELECT DISTINCT locality_code, false, true, 0, 0 FROM locality_cases
  UNION ALL SELECT properties.cod_ine, false, false, 1, CASE WHEN geometry IS NULL THEN 1 ELSE 0 END FROM locality_shapes)
SELECT locality_code, bool_or(c) AS has_census, bool_or(k) AS has_cases, CAST(sum(n) AS BIGINT) AS features,
       CAST(sum(g) AS BIGINT) AS null_geometry
FROM u GROUP BY locality_code"""

_TRIP_NAMES = "(SELECT area_name FROM areas)"

VALIDATE_INPUTS_SQL = f"""
SELECT 'case_reports' AS table_name, 'unknown_code' AS rule,
       (SELECT count(*) FROM case_reports WHERE iso_code NOT IN (SELECT iso_code FROM area_codes)) AS violations
UNION ALL SELECT 'case_reports', 'bad_date',
       (SELECT count(*) FROM case_reports WHERE try_strptime(report_date, '%Y-%m-%d') IS NULL
          OR NOT regexp_full_match(report_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
UNION ALL SELECT 'area_codes', 'unknown_name',
       (SELECT count(*) FROM area_codes WHERE area_name NOT IN {_TRIP_NAMES})
UNION ALL SELECT 'areas', 'duplicate_id',
       (SELECT count(*) FROM (SELECT area_id FROM areas GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'area_census', 'bad_number',
       (SELECT count(*) FROM area_census WHERE sex = 'Total' AND period = 2019 AND trim(place) <> 'Total'
          AND NOT coalesce(regexp_full_match(replace(total, '.', ''), '[0-9]+'), false))
UNION ALL SELECT 'areas', 'missing_population',
       (SELECT count(*) FROM (
          SELECT DISTINCT a.area_id FROM case_reports r JOIN area_codes c USING (iso_code) JOIN areas a USING (area_name)
          WHERE a.area_id NOT IN (
            SELECT area_id FROM (
              SELECT CAST(regexp_extract(trim(place), '^([0-9]+)', 1) AS BIGINT) AS area_id,
                     CAST(replace(total, '.', '') AS BIGINT) AS population
              FROM area_census
              WHERE sex = 'Total' AND period = 2019 AND trim(place) <> 'Total'
                AND regexp_full_match(replace(total, '.', ''), '[0-9]+') AND regexp_matches(trim(place), '^[0-9]+'))
            GROUP BY area_id HAVING min(population) = max(population))))
UNION ALL SELECT 'trips', 'duplicate_edge',
       (SELECT count(*) FROM (SELECT 1 FROM trips GROUP BY trip_date, origin_name, destination_name HAVING count(*) > 1))
UNION ALL SELECT 'trips', 'unknown_area',
       (SELECT count(*) FROM trips WHERE origin_name NOT IN {_TRIP_NAMES} OR destination_name NOT IN {_TRIP_NAMES})
UNION ALL SELECT 'locality_cases', 'missing_census',
       (SELECT count(*) FROM locality_cases WHERE locality_code NOT IN (SELECT locality_code FROM locality_census))"""

REPORT_GAPS_SQL = "WITH " + _FEED_CTES + """,
s AS (SELECT area_id, min(date) AS first_date, max(date) AS last_date, count(*) AS report_days FROM cons GROUP BY 1)
SELECT a.area_id, s.first_date, s.last_date, coalesce(s.report_days, 0) AS report_days,
       CAST(s.last_date - s.first_date + 1 - s.report_days AS BIGINT) AS missing_days
FROM areas a LEFT JOIN s USING (area_id)"""

CODE_ALIAS_USAGE_SQL = "WITH " + _FEED_CTES + """,
pc AS (SELECT area_id, iso_code, count(*) AS n, coalesce(sum(cases_new_pcr), 0) AS pcr FROM feed GROUP BY 1, 2),
top AS (SELECT area_id, iso_code FROM (
          SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY n DESC, iso_code) AS rn FROM pc) WHERE rn = 1),
split AS (SELECT area_id, count(*) AS split_days FROM (
            SELECT area_id, date FROM feed GROUP BY 1, 2 HAVING count(DISTINCT iso_code) >= 2) GROUP BY 1)
SELECT pc.area_id, count(*) AS codes, coalesce(max(s.split_days), 0) AS split_days,
       CAST(sum(CASE WHEN pc.iso_code <> t.iso_code THEN pc.pcr ELSE 0 END) AS BIGINT) AS alias_pcr
FROM pc JOIN top t USING (area_id) LEFT JOIN split s USING (area_id)
GROUP BY pc.area_id HAVING count(*) >= 2"""

NEGATIVE_CASE_REPORTS_SQL = """
WITH k AS (SELECT c.iso_code, a.area_id FROM area_codes c LEFT JOIN areas a USING (area_name)),
n AS (SELECT *, CAST((coalesce(cases_new < 0, false))::INT + (coalesce(cases_new_pcr < 0, false))::INT
        + (coalesce(cases_new_ac < 0, false))::INT + (coalesce(cases_new_ag < 0, false))::INT
        + (coalesce(cases_new_elisa < 0, false))::INT + (coalesce(cases_new_unk < 0, false))::INT AS INTEGER) AS negatives
      FROM case_reports)
SELECT n.iso_code, n.report_date, k.area_id, n.negatives, n.cases_new_pcr
FROM n LEFT JOIN k USING (iso_code) WHERE n.negatives > 0"""

CENSUS_PARSE_FAILURES_SQL = """
SELECT place, sex, period, total, 'no_id' AS reason FROM area_census
WHERE trim(place) <> 'Total' AND NOT coalesce(regexp_matches(trim(place), '^[0-9]+ '), false)
UNION ALL
SELECT place, sex, period, total, 'bad_total' FROM area_census
WHERE trim(place) <> 'Total' AND NOT coalesce(regexp_full_match(replace(total, '.', ''), '[0-9]+'), false)"""

DUPLICATE_EDGE_REPORT_SQL = """
SELECT trip_date, origin_name, destination_name, count(*) AS copies,
       count(DISTINCT (origin_id, destination_id, flux)) = 1 AS identical, count(DISTINCT flux) AS flux_values
FROM trips GROUP BY 1, 2, 3 HAVING count(*) > 1"""

TRIP_AREA_CONSISTENCY_SQL = """
WITH s AS (SELECT trip_date, 'origin' AS side, origin_name AS name, origin_id AS id FROM trips
           UNION ALL SELECT trip_date, 'destination', destination_name, destination_id FROM trips),
j AS (SELECT s.*, n.area_id AS name_id, i.area_id AS id_known FROM s
      LEFT JOIN areas n ON n.area_name = s.name LEFT JOIN areas i ON i.area_id = s.id)
SELECT trip_date, side, name, id, 'unknown_name' AS reason FROM j WHERE name_id IS NULL
UNION ALL SELECT trip_date, side, name, id, 'unknown_id' FROM j WHERE id_known IS NULL AND name_id IS NOT NULL
UNION ALL SELECT trip_date, side, name, id, 'mismatch' FROM j
  WHERE name_id IS NOT NULL AND id_known IS NOT NULL AND name_id <> id"""

UNKNOWN_CODE_REPORT_SQL = """
WITH k AS (SELECT c.iso_code, a.area_id FROM area_codes c LEFT JOIN areas a USING (area_name)),
p AS (SELECT iso_code, count(*) AS rows, min(report_date) AS first_date, max(report_date) AS last_date
      FROM case_reports GROUP BY 1)
SELECT p.iso_code, CASE WHEN k.iso_code IS NULL THEN 'no_code' ELSE 'no_area' END AS reason, rows, first_date, last_date
FROM p LEFT JOIN k USING (iso_code) WHERE k.iso_code IS NULL OR k.area_id IS NULL"""

PEAK_INCIDENCE_PER_AREA_SQL = "WITH " + panel_ctes() + """,
m AS (SELECT *, max(incidence_14) OVER (PARTITION BY area_id) AS peak FROM panel)
SELECT area_id, max(area_name) AS area_name, max(peak) AS peak_incidence_14, min(date) AS peak_date,
       count(*) AS days_at_peak, arg_min(cases_acc, date) AS cases_acc_at_peak
FROM m WHERE incidence_14 IS NOT DISTINCT FROM peak GROUP BY area_id"""

AREA_INCIDENCE_RANK_SQL = "WITH " + panel_ctes() + """
SELECT area_id, date, region_id, incidence_14,
  CAST(dense_rank() OVER (PARTITION BY region_id, date ORDER BY incidence_14 DESC NULLS LAST) AS INTEGER) AS region_rank,
  CAST(dense_rank() OVER (PARTITION BY date ORDER BY incidence_14 DESC NULLS LAST) AS INTEGER) AS overall_rank,
  count(*) OVER (PARTITION BY date) AS areas_that_day
FROM panel"""

DOUBLING_TIME_SQL = "WITH " + panel_ctes() + """,
h AS (SELECT p.area_id, p.date, p.cases_acc,
        (SELECT max(q.date) FROM panel q WHERE q.area_id = p.area_id AND q.date < p.date
           AND q.cases_acc * 2 <= p.cases_acc) AS half_date
      FROM panel p WHERE p.cases_acc > 0)
SELECT area_id, date, cases_acc, half_date, CAST(date - half_date AS INTEGER) AS doubling_days FROM h"""

OUTBREAK_ALERTS_SQL = "WITH " + panel_ctes() + """,
w AS (SELECT area_id, date, incidence_14,
        row_number() OVER o AS rn, lag(incidence_14) OVER o AS previous_14,
        max(CASE WHEN incidence_14 >= 250 THEN rn0 END) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_high
      FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY date) AS rn0 FROM panel)
      WINDOW o AS (PARTITION BY area_id ORDER BY date))
SELECT area_id, date, incidence_14, previous_14, CAST(rn - 1 - coalesce(last_high, 0) AS BIGINT) AS days_below
FROM w WHERE incidence_14 >= 250 AND previous_14 < 250"""

STREAM_AREA_TOTALS_SQL = "WITH " + _FEED_CTES + """
SELECT area_id, CAST(coalesce(sum(cases_new_pcr), 0) AS BIGINT) AS cases_total, min(date) AS first_date,
       max(date) AS last_date, count(*) AS report_rows FROM feed GROUP BY 1"""

STREAM_WEEKLY_REGION_CASES_SQL = "WITH " + _FEED_CTES + f"""
SELECT region_id, {_week('date')} AS week_end, CAST(coalesce(sum(cases_new_pcr), 0) AS BIGINT) AS cases_pcr,
       count(*) AS report_rows FROM feed GROUP BY 1, 2"""

STREAM_CASE_INGEST_SQL = "WITH " + _FEED_CTES + """
SELECT iso_code, area_id, date, cases_new, cases_new_pcr, cases_new_ac, cases_new_ag, cases_new_elisa, cases_new_unk
FROM feed"""

STREAM_TRIP_INGEST_SQL = """
SELECT trip_date AS date, origin_id, destination_id, origin_name, destination_name, flux,
       origin_name = destination_name AS internal
FROM trips WHERE origin_name IN (SELECT area_name FROM areas) AND destination_name IN (SELECT area_name FROM areas)"""

STREAM_LOCALITY_WEEKLY_NEW_SQL = """
WITH d AS (SELECT locality_code, CAST(strptime(snapshot_date, '%d/%m/%Y') AS DATE) AS snapshot_day,
                  max(cases) AS cases FROM locality_cases GROUP BY 1, 2)
SELECT locality_code, snapshot_day, cases,
       cases - lag(cases) OVER (PARTITION BY locality_code ORDER BY snapshot_day) AS new_cases FROM d"""

LOCALITY_SNAPSHOT_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT locality_code, CAST(strptime(snapshot_date, '%d/%m/%Y') AS DATE) AS snapshot_day,
                  locality_name, active, recovered, cases, deceased FROM locality_cases),
r AS (SELECT *, row_number() OVER (PARTITION BY locality_code ORDER BY snapshot_day DESC, cases DESC, deceased DESC,
        locality_name DESC, active DESC NULLS LAST, recovered DESC) AS rn FROM d)
SELECT locality_code, snapshot_day, locality_name, active, recovered, cases, deceased FROM r WHERE rn = 1"""

REFRESH_OUTPUTS_SQL = "WITH " + _MOBILITY_CTES.replace("mob AS (", "mob0 AS (") + """,
mob AS (SELECT * FROM mob0), """ + _LOCALITY_CTES + """
SELECT 'area_panel' AS output, (SELECT count(*) FROM panel) AS rows
UNION ALL SELECT 'mobility', (SELECT count(*) FROM mob)
UNION ALL SELECT 'localities', (SELECT count(*) FROM li)"""

REGION_EXPOSURE_ALERTS_SQL = """
SELECT region_id, week_end, weighted_incidence_14, previous_14, inbound_flux FROM (
  SELECT *, lag(weighted_incidence_14) OVER (PARTITION BY region_id ORDER BY week_end) AS previous_14
  FROM (""" + REGION_IMPORT_WEEKLY_SQL + """))
WHERE weighted_incidence_14 >= 250 AND previous_14 < 250"""
