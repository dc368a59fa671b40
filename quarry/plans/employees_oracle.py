"""Reference SQL (DuckDB dialect) stating what the employee and graph jobs return.

Each constant runs over views named after the tables (``person_info``,
``employment_info``, ``region_names``, ``adjacency_lists``) and is used by
the tests to check the Spark jobs.
"""

from quarry.sources.employees import EMPLOYMENT_FIELDS, PERSON_FIELDS

_JTRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _jtrim(x: str) -> str:
    return _JTRIM.format(x=x)


def _records(table: str, name: str, fields: list[str]) -> str:
    cols = ", ".join(f"p[{i + 2}] AS {f}" for i, f in enumerate(fields))
    return f"""
{name}_raw AS (SELECT line_id, line, string_split(line, ',') AS p FROM {table}),
{name} AS (SELECT line_id, line, {_jtrim('p[1]')} AS guid, {cols} FROM {name}_raw WHERE {_jtrim('p[1]')} <> '')"""


def _latest(name: str) -> str:
    return f"""
{name}_cur AS (SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY guid ORDER BY line_id DESC) = 1)"""


_PERSON = _records("person_info", "person", PERSON_FIELDS)
_JOB = _records("employment_info", "job", EMPLOYMENT_FIELDS)
_P = ", ".join(PERSON_FIELDS)
_E = ", ".join(EMPLOYMENT_FIELDS)

PERSON_RECORDS_SQL = f"WITH {_PERSON} SELECT line_id, guid, {_P} FROM person"

EMPLOYMENT_RECORDS_SQL = f"WITH {_JOB} SELECT line_id, guid, {_E} FROM job"

LATEST_PERSON_RECORDS_SQL = f"WITH {_PERSON}, {_latest('person')} SELECT guid, line_id, {_P} FROM person_cur"

PERSON_RECORD_HISTORY_SQL = f"""WITH {_PERSON},
marked AS (
  SELECT *, row({_P}) IS DISTINCT FROM lag(row({_P})) OVER w OR row_number() OVER w = 1 AS opens
  FROM person WINDOW w AS (PARTITION BY guid ORDER BY line_id))
SELECT guid, CAST(row_number() OVER w AS INTEGER) AS version, line_id AS from_line_id, lead(line_id) OVER w AS to_line_id, {_P}
FROM marked WHERE opens WINDOW w AS (PARTITION BY guid ORDER BY line_id)"""

LATEST_EMPLOYMENT_RECORDS_SQL = f"WITH {_JOB}, {_latest('job')} SELECT guid, line_id, {_E} FROM job_cur"

ENRICH_EMPLOYMENT_SQL = f"""WITH {_PERSON}, {_JOB}, {_latest('person')}
SELECT job.guid, {', '.join('person_cur.' + f for f in PERSON_FIELDS)}, {', '.join('job.' + f for f in EMPLOYMENT_FIELDS)}
FROM job JOIN person_cur ON person_cur.guid = job.guid"""

MERGE_EMPLOYEE_RECORDS_SQL = f"""WITH {_PERSON}, {_JOB}, {_latest('person')}, {_latest('job')}
SELECT job_cur.guid, {', '.join('person_cur.' + f for f in PERSON_FIELDS)}, {', '.join('job_cur.' + f for f in EMPLOYMENT_FIELDS)}
FROM job_cur JOIN person_cur ON person_cur.guid = job_cur.guid"""

_HIDDEN = [("gender", "state", "zip_code"), ("gender", "state", "left(zip_code, 3)"), ("gender", "state", "NULL"), ("gender", "NULL", "NULL"), ("NULL", "NULL", "NULL")]
_LEVELS = ",".join(f"""
l{i} AS (SELECT id, occupation, gender, state, zip_code, {g} AS g, {s} AS s, {z} AS z, count(*) OVER (PARTITION BY {g}, {s}, {z}) AS n
  FROM {f'l{i - 1} WHERE n < 10' if i else 'clean'})""" for i, (g, s, z) in enumerate(_HIDDEN))

ANONYMOUS_EMPLOYEE_RECORDS_SQL = f"""WITH merged AS ({MERGE_EMPLOYEE_RECORDS_SQL}),
clean AS (
  SELECT guid AS id, occupation, nullif({_jtrim('gender')}, '') AS gender, upper(nullif({_jtrim('state')}, '')) AS state,
    CASE WHEN length({_jtrim('zip_code')}) BETWEEN 1 AND 4 THEN lpad({_jtrim('zip_code')}, 5, '0') ELSE nullif({_jtrim('zip_code')}, '') END AS zip_code
  FROM merged), {_LEVELS}
{' UNION ALL '.join(f'SELECT g AS gender, s AS state, z AS zip_code, occupation FROM l{i} WHERE n >= 10' for i in range(5))}"""

EMPLOYEE_JOIN_COUNTS_SQL = f"""WITH {_PERSON}, {_JOB}
SELECT (SELECT count(*) FROM person) AS left_rows, (SELECT count(*) FROM job) AS right_rows,
  (SELECT count(*) FROM (SELECT DISTINCT guid FROM person) a JOIN (SELECT DISTINCT guid FROM job) b USING (guid)) AS joined_rows"""

TAGGED_EMPLOYEE_UNION_SQL = f"""WITH {_PERSON}, {_JOB}
SELECT 'personal' AS source, line_id, guid, {_P}, {', '.join('NULL::VARCHAR AS ' + f for f in EMPLOYMENT_FIELDS)} FROM person
UNION ALL
SELECT 'employment', line_id, guid, {', '.join('NULL::VARCHAR AS ' + f for f in PERSON_FIELDS)}, {_E} FROM job"""

UNMATCHED_EMPLOYEE_KEYS_SQL = f"""WITH {_PERSON}, {_JOB},
pc AS (SELECT guid, count(*) AS n FROM person GROUP BY guid),
jc AS (SELECT guid, count(*) AS n FROM job GROUP BY guid)
SELECT guid, 'personal' AS side, n AS line_count FROM pc WHERE guid NOT IN (SELECT guid FROM jc)
UNION ALL
SELECT guid, 'employment', n FROM jc WHERE guid NOT IN (SELECT guid FROM pc)"""

DUPLICATE_EMPLOYEE_KEYS_SQL = f"""WITH {_PERSON}, {_JOB}
SELECT guid, 'personal' AS side, count(*) AS line_count, count(DISTINCT line) AS distinct_lines
FROM person GROUP BY guid HAVING count(*) >= 2
UNION ALL
SELECT guid, 'employment', count(*), count(DISTINCT line) FROM job GROUP BY guid HAVING count(*) >= 2"""

EMPLOYEE_COUNTS_BY_REGION_NAME_SQL = f"""WITH {_PERSON}, {_JOB}, {_latest('person')}, {_latest('job')},
lk_raw AS (
  SELECT line_id, upper({_jtrim("split_part(line, chr(9), 1)")}) AS region_code,
    {_jtrim("split_part(line, chr(9), 2)")} AS region_name
  FROM region_names WHERE contains(line, chr(9))),
lk AS (SELECT region_code, arg_max(region_name, line_id) AS region_name FROM lk_raw GROUP BY region_code),
m AS (SELECT upper({_jtrim('person_cur.state')}) AS region_code FROM job_cur JOIN person_cur USING (guid))
SELECT coalesce(lk.region_name, 'OTHER') AS region_name, count(*) AS employee_count
FROM m LEFT JOIN lk USING (region_code) GROUP BY 1"""

EMPLOYEE_REGION_MISMATCHES_SQL = f"""WITH {_PERSON}, {_JOB}, {_latest('person')}, {_latest('job')},
lk AS (SELECT DISTINCT upper({_jtrim("split_part(line, chr(9), 1)")}) AS region_code
       FROM region_names WHERE contains(line, chr(9)))
SELECT person_cur.guid, person_cur.state, person_cur.line_id AS person_line_id, job_cur.line_id AS employment_line_id
FROM job_cur JOIN person_cur USING (guid)
WHERE upper({_jtrim('person_cur.state')}) IS NULL
   OR upper({_jtrim('person_cur.state')}) NOT IN (SELECT region_code FROM lk)"""

# --- graph -----------------------------------------------------------------

_NODES = """
gp AS (SELECT line_id, string_split(line, chr(9)) AS p FROM adjacency_lists),
nodes AS (
  SELECT line_id, p[1] AS id,
    CASE WHEN len(p) >= 2 THEN list_filter(string_split(p[2], ','), lambda x: x <> '') ELSE []::VARCHAR[] END AS neighbours,
    coalesce(try_cast(p[3] AS INTEGER), -1) AS distance,
    coalesce(nullif(p[4], ''), 'P') AS state
  FROM gp),
cur AS (SELECT id, neighbours, distance, state FROM nodes WHERE id <> ''
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1)"""

GRAPH_NODES_SQL = f"WITH {_NODES} SELECT line_id, id, neighbours, distance, state FROM nodes"

GRAPH_EDGES_SQL = f"WITH {_NODES} SELECT line_id, id AS src, unnest(neighbours) AS dst FROM nodes"

BFS_STEP_SQL = f"""WITH {_NODES},
reach AS (SELECT dst AS id, max(distance + 1) AS d FROM (
  SELECT unnest(neighbours) AS dst, distance FROM cur WHERE state = 'C') GROUP BY dst),
j AS (SELECT coalesce(cur.id, reach.id) AS id, cur.neighbours, cur.distance, cur.state, reach.d
      FROM cur FULL OUTER JOIN reach ON cur.id = reach.id)
SELECT id, coalesce(neighbours, []::VARCHAR[]) AS neighbours,
  CASE WHEN state = 'C' THEN distance WHEN d IS NOT NULL AND (state IS NULL OR state = 'P') THEN d ELSE distance END AS distance,
  CASE WHEN state = 'C' THEN 'D' WHEN d IS NOT NULL AND (state IS NULL OR state = 'P') THEN 'C' ELSE state END AS state
FROM j"""

# Shortest search distance of every id, from all C rows; D rows are visited
# but never expanded. The depth bound exceeds the greatest distance.
_SEARCH = f"""{_NODES},
edges AS (SELECT DISTINCT id AS src, unnest(neighbours) AS dst FROM cur WHERE state <> 'D'),
walk(id, d) AS (
  SELECT id, distance FROM cur WHERE state = 'C'
  UNION
  SELECT edges.dst, walk.d + 1 FROM walk JOIN edges ON edges.src = walk.id
  WHERE walk.d < 200 AND walk.id NOT IN (SELECT id FROM cur WHERE state = 'D')),
found AS (SELECT id, min(d) AS d FROM walk WHERE id NOT IN (SELECT id FROM cur WHERE state = 'D') GROUP BY id),
res AS (
  SELECT coalesce(cur.id, found.id) AS id, cur.neighbours, cur.distance AS in_distance, cur.state AS in_state,
    CASE WHEN cur.state = 'D' THEN cur.distance ELSE found.d END AS d,
    found.d IS NOT NULL AS searched, found.d - (SELECT min(distance) FROM cur WHERE state = 'C') AS h
  FROM cur FULL OUTER JOIN found ON cur.id = found.id)"""

GRAPH_HOP_DISTANCES_SQL = f"""WITH RECURSIVE {_SEARCH}
SELECT id, coalesce(neighbours, []::VARCHAR[]) AS neighbours, coalesce(d, -1) AS distance,
  CASE WHEN d IS NOT NULL THEN 'D' ELSE 'P' END AS state FROM res"""

RESUME_HOP_DISTANCES_SQL = GRAPH_HOP_DISTANCES_SQL

HOP_DISTANCE_HISTOGRAM_SQL = f"""WITH RECURSIVE {_SEARCH}
SELECT coalesce(d, -1) AS distance, count(*) AS node_count FROM res GROUP BY 1"""

_SNAPSHOTS = f"""{_SEARCH},
rounds AS (SELECT range AS r FROM range(0, coalesce((SELECT max(h) FROM res WHERE searched), -1) + 1)),
snap AS (
  SELECT CAST(r AS INTEGER) AS round, id,
    CASE WHEN searched AND h <= r + 1 THEN d ELSE in_distance END AS distance,
    CASE WHEN in_state = 'D' THEN 'D' WHEN searched AND h <= r THEN 'D'
         WHEN searched AND h = r + 1 THEN 'C' ELSE in_state END AS state
  FROM res JOIN rounds ON in_state IS NOT NULL OR (searched AND h <= r + 1))"""

GRAPH_BFS_SNAPSHOTS_SQL = f"WITH RECURSIVE {_SNAPSHOTS} SELECT round, id, distance, state FROM snap"

REACHED_COUNTS_BY_ROUND_SQL = f"""WITH RECURSIVE {_SNAPSHOTS}
SELECT round, count(*) FILTER (WHERE state <> 'P') AS reached FROM snap GROUP BY round"""

DANGLING_NEIGHBOURS_SQL = f"""WITH {_NODES},
listed AS (SELECT DISTINCT line_id, unnest(neighbours) AS id FROM nodes)
SELECT id, count(*) AS referencing_rows FROM listed WHERE id NOT IN (SELECT id FROM nodes) GROUP BY id"""
