"""Reference SQL (DuckDB dialect) stating what each sighting job returns.

Each constant runs over views named after the tables (``sighting_reports``,
``region_names``) and is used by the tests to check the Spark jobs row by
row. Java-style trimming is written as a regex over U+0000..U+0020.
"""

# Java-style trim of a text expression.
_JTRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _jtrim(x: str) -> str:
    return _JTRIM.format(x=x)


# Field counts and Java-split parts of every report line.
_SPLIT = """
r AS (
  SELECT line_id, file, byte_offset, line,
    CASE WHEN line = '' THEN 1 WHEN rtrim(line, chr(9)) = '' THEN 0
         ELSE len(string_split(rtrim(line, chr(9)), chr(9))) END AS n,
    CASE WHEN line = '' THEN [''] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS p
  FROM sighting_reports)"""

_VALID = f"""
v AS (
  SELECT line_id, {_jtrim('p[3]')} AS location, {_jtrim('p[4]')} AS shape, {_jtrim('p[5]')} AS duration
  FROM r WHERE n = 6)"""

_VALID_AT_LEAST = _VALID.replace("WHERE n = 6", "WHERE n >= 6")


def _seconds(source: str, text: str, pattern: str, name: str = "s") -> str:
    return f"""
{name}_raw AS (
  SELECT *, try_cast(regexp_extract({text}, '{pattern}', 1) AS BIGINT) AS num,
    lower(regexp_extract({text}, '{pattern}', 2)) AS unit
  FROM {source}),
{name} AS (
  SELECT * EXCLUDE (num, unit, sec_h), CAST(sec_h AS BIGINT) AS seconds FROM (
    SELECT *, CAST(num AS HUGEINT) * CASE unit WHEN 'min' THEN 60 WHEN 'hour' THEN 3600 ELSE 1 END AS sec_h
    FROM {name}_raw WHERE num IS NOT NULL) WHERE sec_h <= 9223372036854775807)"""


STRICT = r"(?i)(\d+)\s+(min|sec|hour)"
LENIENT = r"(?i)(\d+)\s*(min|sec|hour)"
LOWER = r"(?i)(\d+)(?:\s*(?:-|to)\s*\d+)?\s+(min|sec|hour)"
_CODE = r"(?s)^.*,\s*([A-Za-z]{2})"

_STATS = """min(seconds) AS min_seconds, max(seconds) AS max_seconds,
  CAST(sum(seconds) AS DOUBLE) / count(*) AS mean_seconds, CAST(sum(seconds) AS BIGINT) AS total_seconds,
  count(*) AS sighting_count"""

_LOOKUP = f"""
lk_raw AS (
  SELECT line_id, upper({_jtrim("split_part(line, chr(9), 1)")}) AS region_code,
    {_jtrim("split_part(line, chr(9), 2)")} AS region_name
  FROM region_names WHERE contains(line, chr(9))),
lk AS (
  SELECT region_code, arg_max(region_name, line_id) AS region_name, max(line_id) AS line_id
  FROM lk_raw GROUP BY region_code)"""


def _shape_stats(pattern: str) -> str:
    return f"""WITH {_SPLIT}, {_VALID},
sv AS (SELECT * FROM v WHERE shape <> '' AND duration <> ''),
{_seconds('sv', 'duration', pattern)}
SELECT lower(shape) AS shape, {_STATS} FROM s GROUP BY 1"""


SHAPE_DURATION_STATS_SQL = _shape_stats(STRICT)

SHAPE_DURATION_STATS_DOCUMENTED_SQL = _shape_stats(LOWER)

SHAPE_DURATION_STATS_LENIENT_SQL = f"""WITH
r AS (SELECT line, string_split(line, chr(9)) AS p FROM sighting_reports
      WHERE length(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) > 0),
sv AS (SELECT p[4] AS shape, p[5] AS duration FROM r WHERE len(p) >= 5 AND p[4] <> '' AND p[5] <> ''),
{_seconds('sv', 'duration', LENIENT)},
k AS (SELECT trim(shape, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS shape, seconds FROM s)
SELECT shape, {_STATS} FROM k WHERE shape <> '' GROUP BY 1"""

STATE_DURATION_STATS_SQL = f"""WITH {_SPLIT}, {_VALID_AT_LEAST},
c AS (SELECT *, upper(regexp_extract(location, '{_CODE}', 1)) AS region_code FROM v
      WHERE location <> '' AND duration <> ''),
cv AS (SELECT * FROM c WHERE region_code <> ''),
{_seconds('cv', 'duration', STRICT)}
SELECT region_code, {_STATS} FROM s GROUP BY 1"""

STATE_NAME_DURATION_STATS_SQL = f"""WITH {_SPLIT}, {_VALID}, {_LOOKUP},
c AS (SELECT *, upper(regexp_extract(location, '{_CODE}', 1)) AS region_code FROM v
      WHERE location <> '' AND duration <> ''),
cv AS (SELECT * FROM c WHERE region_code <> ''),
{_seconds('cv', 'duration', STRICT)}
SELECT coalesce(lk.region_name, 'OTHER') AS region_name, {_STATS}
FROM s LEFT JOIN lk USING (region_code) GROUP BY 1"""

STATE_SIGHTING_COUNTS_SQL = f"""WITH {_SPLIT}, {_VALID},
c AS (SELECT regexp_extract(location, '{_CODE}', 1) AS region_code FROM v WHERE location <> '')
SELECT region_code, count(*) AS sighting_count FROM c WHERE region_code <> '' GROUP BY 1"""

REGION_LOOKUP_SQL = f"""WITH {_LOOKUP} SELECT region_code, region_name, line_id FROM lk"""

REGION_NAME_SIGHTING_COUNTS_SQL = f"""WITH {_SPLIT}, {_VALID}, {_LOOKUP},
c AS (SELECT upper(regexp_extract(location, '{_CODE}', 1)) AS region_code FROM v WHERE location <> '')
SELECT coalesce(lk.region_name, 'OTHER') AS region_name, count(*) AS sighting_count
FROM c LEFT JOIN lk USING (region_code) WHERE c.region_code <> '' GROUP BY 1"""

UNMATCHED_REGION_CODES_SQL = f"""WITH {_SPLIT}, {_VALID}, {_LOOKUP},
c AS (SELECT upper(regexp_extract(location, '{_CODE}', 1)) AS region_code FROM v WHERE location <> '')
SELECT region_code, count(*) AS sighting_count FROM c
WHERE region_code <> '' AND region_code NOT IN (SELECT region_code FROM lk) GROUP BY 1"""

SHAPE_SIGHTING_COUNTS_SQL = f"""WITH {_SPLIT}, {_VALID}
SELECT lower(shape) AS shape, count(*) AS sighting_count FROM v WHERE shape <> '' GROUP BY 1"""

SHAPE_REGION_DURATION_STATS_SQL = f"""WITH {_SPLIT}, {_VALID},
c AS (SELECT *, upper(regexp_extract(location, '{_CODE}', 1)) AS region_code FROM v
      WHERE shape <> '' AND location <> '' AND duration <> ''),
cv AS (SELECT * FROM c WHERE region_code <> ''),
{_seconds('cv', 'duration', STRICT)}
SELECT lower(shape) AS shape, region_code, {_STATS} FROM s GROUP BY 1, 2"""

SIGHTING_VALIDATION_COUNTS_SQL = f"""WITH {_SPLIT}
SELECT count(*) FILTER (WHERE n <> 6) AS bad_lines, count(*) FILTER (WHERE n < 6) AS too_few_tabs,
  count(*) FILTER (WHERE n > 6) AS too_many_tabs FROM r"""

REJECTED_SIGHTING_LINES_SQL = f"""WITH {_SPLIT}
SELECT line_id, file, byte_offset, line, CAST(n AS INTEGER) AS field_count,
  CASE WHEN n < 6 THEN 'too_few_tabs' ELSE 'too_many_tabs' END AS reason
FROM r WHERE n <> 6"""

SIGHTING_FIELDS_SQL = f"""WITH {_SPLIT}
SELECT line_id, p[1] AS sighted_at, p[2] AS reported_at, p[3] AS location, p[4] AS shape,
  p[5] AS duration, p[6] AS description FROM r WHERE n = 6"""


def _duration_rows(pattern: str) -> str:
    return f"""WITH {_SPLIT}, {_VALID},
dv AS (SELECT * FROM v WHERE duration <> ''),
{_seconds('dv', 'duration', pattern)}
SELECT line_id, duration, seconds FROM s"""


SIGHTING_DURATION_SECONDS_SQL = _duration_rows(STRICT)

SIGHTING_DURATION_SECONDS_LENIENT_SQL = _duration_rows(LENIENT)

SIGHTING_DURATION_LOWER_BOUND_SQL = _duration_rows(LOWER)

SIGHTING_REGION_CODES_SQL = f"""WITH {_SPLIT}, {_VALID},
c AS (SELECT line_id, location, regexp_extract(location, '{_CODE}', 1) AS region_code FROM v WHERE location <> '')
SELECT line_id, location, region_code FROM c WHERE region_code <> ''"""

UNPARSED_DURATIONS_SQL = f"""WITH {_SPLIT}, {_VALID},
dv AS (SELECT * FROM v WHERE duration <> ''),
{_seconds('dv', 'duration', STRICT)}
SELECT duration, count(*) AS line_count FROM dv
WHERE line_id NOT IN (SELECT line_id FROM s) GROUP BY 1"""

REPEATED_SIGHTING_LINES_SQL = """SELECT line, count(*) AS occurrences, min(line_id) AS first_line_id
FROM sighting_reports GROUP BY line HAVING count(*) >= 2"""

DAILY_VALIDATION_COUNTS_SQL = f"""WITH {_SPLIT}
SELECT CAST(s.received_at AS DATE) AS received_date, count(*) AS total_lines,
  count(*) FILTER (WHERE n <> 6) AS bad_lines, count(*) FILTER (WHERE n < 6) AS too_few_tabs,
  count(*) FILTER (WHERE n > 6) AS too_many_tabs
FROM r JOIN sighting_reports s USING (line_id) GROUP BY 1"""

_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') AND NOT starts_with({x}, '0000') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"

SIGHTING_REPORT_LAG_STATS_SQL = f"""WITH {_SPLIT},
f AS (
  SELECT lower({_jtrim('p[4]')}) AS shape,
    date_diff('day', {_DATE.format(x=_jtrim('p[1]'))}, {_DATE.format(x=_jtrim('p[2]'))}) AS lag_days
  FROM r WHERE n = 6)
SELECT shape, min(lag_days) AS min_lag_days, max(lag_days) AS max_lag_days,
  CAST(sum(lag_days) AS DOUBLE) / count(*) AS mean_lag_days, count(*) AS report_count
FROM f WHERE shape <> '' AND lag_days IS NOT NULL GROUP BY shape"""

SIGHTING_MONTHLY_TRENDS_SQL = f"""WITH {_SPLIT}, {_LOOKUP},
c AS (
  SELECT upper(regexp_extract({_jtrim('p[3]')}, '{_CODE}', 1)) AS region_code, date_trunc('month', {_DATE.format(x=_jtrim('p[1]'))}) AS month
  FROM r WHERE n = 6),
m AS (
  SELECT coalesce(lk.region_name, 'OTHER') AS region_name, CAST(month AS DATE) AS month, count(*) AS k
  FROM c LEFT JOIN lk USING (region_code) WHERE c.region_code <> '' AND month IS NOT NULL GROUP BY 1, 2),
filled AS (
  SELECT region_name, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m GROUP BY region_name)
SELECT region_name, month, coalesce(k, 0) AS sighting_count,
  CAST(coalesce(sum(k) OVER (PARTITION BY region_name ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS twelve_month_count
FROM filled LEFT JOIN m USING (region_name, month)"""

COMPACT_INCREMENTAL_RESULTS_SQL = f"""WITH {_SPLIT}, {_VALID},
sv AS (SELECT * FROM v WHERE shape <> '' AND duration <> ''),
{_seconds('sv', 'duration', STRICT)}
SELECT lower(shape) AS shape, {_STATS}, count(DISTINCT received_at) AS batch_count
FROM s JOIN sighting_reports USING (line_id) GROUP BY 1"""

SIGHTING_INCIDENTS_SQL = f"""WITH {_SPLIT},
c AS (
  SELECT line, line_id, upper(regexp_extract({_jtrim('p[3]')}, '{_CODE}', 1)) AS region_code, {_DATE.format(x=_jtrim('p[1]'))} AS day,
    lower({_jtrim(f"regexp_extract({_jtrim('p[3]')}, '^[^,(]*')")}) AS city
  FROM r WHERE n = 6),
o AS (
  SELECT *, CASE WHEN day - lag(day) OVER w <= 1 THEN 0 ELSE 1 END AS opens
  FROM c WHERE region_code <> '' AND city <> '' AND day IS NOT NULL WINDOW w AS (PARTITION BY region_code, city ORDER BY day, line_id)),
i AS (SELECT *, sum(opens) OVER (PARTITION BY region_code, city ORDER BY day, line_id) AS incident FROM o)
SELECT region_code, city, min(day) AS first_date, max(day) AS last_date, count(*) AS report_count, count(DISTINCT line) AS distinct_reports,
  min(line_id) AS first_line_id
FROM i GROUP BY region_code, city, incident"""

SHAPE_CHARACTERISTIC_WORDS_SQL = f"""WITH {_SPLIT},
d AS (SELECT line_id, lower({_jtrim('p[4]')}) AS shape, p[6] AS description FROM r WHERE n = 6 AND {_jtrim('p[4]')} <> ''),
w AS (SELECT DISTINCT line_id, shape, lower(unnest(regexp_extract_all(description, '\\p{{L}}+'))) AS word FROM d),
a AS (SELECT shape, word, count(*) AS shape_lines, sum(count(*)) OVER (PARTITION BY word) AS all_lines FROM w GROUP BY shape, word),
t AS (SELECT shape, count(*) AS s, sum(count(*)) OVER () AS n FROM d GROUP BY shape),
g AS (
  SELECT shape, word, shape_lines, CAST(all_lines AS BIGINT) AS all_lines,
    unnest([[shape_lines, s, all_lines], [s - shape_lines, s, n - all_lines], [all_lines - shape_lines, n - s, all_lines],
            [n - s - all_lines + shape_lines, n - s, n - all_lines]]::DOUBLE[][]) AS o, CAST(n AS DOUBLE) AS n
  FROM a JOIN t USING (shape) WHERE shape_lines * n > s * all_lines),
scored AS (
  SELECT shape, word, shape_lines, all_lines, sum(CASE WHEN o[1] > 0 THEN 2 * o[1] * ln(o[1] * n / (o[2] * o[3])) ELSE 0 END) AS score
  FROM g GROUP BY shape, word, shape_lines, all_lines)
SELECT shape, CAST(row_number() OVER (PARTITION BY shape ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, word, shape_lines, all_lines, score
FROM scored QUALIFY rank <= 20"""
