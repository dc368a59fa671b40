"""Reference SQL (DuckDB dialect) stating what the patent and citation jobs return.

Each constant runs over views named after the tables (``patent_records``,
``patent_citations``) and is used by the tests to check the Spark jobs.
"""

from quarry.sources.citations import CITATION_HEADER
from quarry.sources.patents import PATENT_FIELD_NAMES, PATENT_HEADER

_JTRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_ASCII_BIGINT = "CASE WHEN regexp_full_match({x}, '[0-9]+') THEN try_cast({x} AS BIGINT) END"


def _num(x: str) -> str:
    t = _JTRIM.format(x=x)
    return _ASCII_BIGINT.format(x=t)


def _sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# CSV fields of every non-header patent line, unquoted, as list ``f``.
_FIELDS = f"""
pl AS (
  SELECT line_id, file, byte_offset, line,
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM patent_records WHERE line <> {_sql_str(PATENT_HEADER)}),
pf AS (
  SELECT line_id, file, byte_offset, line, len(raw) AS nf,
    list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
      THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM pl)"""

_BIGINT = {"PATENT", "ASSIGNEE"}
_STRING = {"COUNTRY", "POSTATE"}
_DOUBLE = set(PATENT_FIELD_NAMES[14:])


def _typed(name: str) -> str:
    i = PATENT_FIELD_NAMES.index(name.upper()) + 1
    if name.upper() in _STRING:
        return f"nullif(f[{i}], '') AS {name.lower()}"
    sql_type = "BIGINT" if name.upper() in _BIGINT else "DOUBLE" if name.upper() in _DOUBLE else "INTEGER"
    return f"try_cast(f[{i}] AS {sql_type}) AS {name.lower()}"


PATENT_RECORDS_TYPED_SQL = f"""WITH {_FIELDS}
SELECT line_id, {', '.join(_typed(n) for n in PATENT_FIELD_NAMES)} FROM pf"""

REJECTED_PATENT_LINES_SQL = f"""WITH {_FIELDS}
SELECT line_id, line, CAST(nf AS INTEGER) AS field_count,
  CASE WHEN nf <> 23 THEN 'field_count' ELSE 'patent_number' END AS reason
FROM pf WHERE nf <> 23 OR try_cast(f[1] AS BIGINT) IS NULL"""

_CLAIMS = f"""WITH {_FIELDS},
c AS (SELECT {_typed('country')}, {_typed('gyear')}, {_typed('claims')} FROM pf)"""

AVERAGE_CLAIMS_BY_COUNTRY_SQL = f"""{_CLAIMS}
SELECT country, CAST(sum(claims) AS DOUBLE) / count(*) AS mean_claims FROM c WHERE claims IS NOT NULL GROUP BY 1"""

AVERAGE_CLAIMS_BY_COUNTRY_YEAR_SQL = f"""{_CLAIMS}
SELECT country, gyear, CAST(sum(claims) AS DOUBLE) / count(*) AS mean_claims, count(*) AS line_count
FROM c WHERE claims IS NOT NULL GROUP BY 1, 2"""

CLAIMS_STATS_BY_COUNTRY_SQL = f"""{_CLAIMS}
SELECT country, min(claims) AS min_claims, max(claims) AS max_claims,
  CAST(sum(claims) AS DOUBLE) / count(*) AS mean_claims, CAST(sum(claims) AS BIGINT) AS total_claims,
  count(*) AS line_count
FROM c WHERE claims IS NOT NULL GROUP BY 1"""

# Latest line per patent number.
_LATEST = f"""
pn AS (SELECT line_id, {_typed('patent')}, {_typed('country')}, {_typed('cmade')} FROM pf),
latest AS (
  SELECT patent, arg_max(country, line_id) AS country, arg_max(cmade, line_id) AS cmade
  FROM pn WHERE patent IS NOT NULL GROUP BY patent)"""

PATENT_COUNTS_BY_COUNTRY_SQL = f"""WITH {_FIELDS}, {_LATEST}
SELECT country, count(*) AS patent_count FROM latest GROUP BY 1"""

CONFLICTING_PATENT_RECORDS_SQL = f"""WITH {_FIELDS}
SELECT try_cast(f[1] AS BIGINT) AS patent, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
  max(line_id) AS latest_line_id
FROM pf WHERE try_cast(f[1] AS BIGINT) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

PARTITION_PATENTS_BY_COUNTRY_SQL = f"""WITH {_FIELDS}
SELECT line_id, substring(nullif(f[5], ''), 1, 2) AS country_code, line FROM pf"""

CLUSTER_PATENTS_BY_COUNTRY_SQL = f"""WITH {_FIELDS},
c AS (SELECT line_id, file, byte_offset, line, substring(nullif(f[5], ''), 1, 2) AS country_code FROM pf)
SELECT line_id, country_code, line,
  row_number() OVER (PARTITION BY country_code ORDER BY file, byte_offset, line_id) AS seq FROM c"""

SPLIT_PATENT_COLUMNS_SQL = f"""WITH {_FIELDS}
SELECT line_id, {_typed('patent')}, {_typed('gyear')}, {_typed('gdate')}, {_typed('country')}, {_typed('postate')} FROM pf"""

# Citation pairs split at the first comma.
_PAIRS = f"""
cp AS (
  SELECT line_id,
    CASE WHEN strpos(line, ',') > 0 THEN substring(line, 1, strpos(line, ',') - 1) ELSE line END AS citing,
    CASE WHEN strpos(line, ',') > 0 THEN substring(line, strpos(line, ',') + 1) ELSE '' END AS cited
  FROM patent_citations WHERE line <> {_sql_str(CITATION_HEADER)})"""

CITATION_PAIRS_SQL = f"WITH {_PAIRS} SELECT line_id, citing, cited FROM cp"

INVERT_CITATIONS_SQL = f"""WITH {_PAIRS}
SELECT cited, string_agg(citing, ',' ORDER BY citing) AS citing_list FROM cp GROUP BY cited"""

CITATION_LISTS_IN_PARTS_SQL = f"""WITH {_PAIRS},
placed AS (SELECT cited, citing, (row_number() OVER (PARTITION BY cited ORDER BY citing) - 1) // 1000 + 1 AS part FROM cp)
SELECT cited, CAST(part AS INTEGER) AS part, string_agg(citing, ',' ORDER BY citing) AS citing_list, count(*) AS citing_count
FROM placed GROUP BY cited, part"""

CITED_PATENT_COUNTS_SQL = f"WITH {_PAIRS} SELECT cited, count(*) AS citation_count FROM cp GROUP BY cited"

CITING_PATENT_COUNTS_SQL = f"WITH {_PAIRS} SELECT citing, count(*) AS citation_count FROM cp GROUP BY citing"

TOP_CITED_PATENTS_SQL = f"""WITH {_PAIRS},
n AS (SELECT cited, count(*) AS citation_count FROM cp GROUP BY cited),
r AS (SELECT *, CAST(rank() OVER (ORDER BY citation_count DESC) AS INTEGER) AS rank FROM n)
SELECT cited, citation_count, rank FROM r WHERE rank <= 100"""

_NUMERIC = f"""
np AS (SELECT line_id, {_num('citing')} AS citing, {_num('cited')} AS cited FROM cp)"""

CITATION_COUNTRY_FLOWS_SQL = f"""WITH {_FIELDS}, {_LATEST}, {_PAIRS}, {_NUMERIC}
SELECT a.country AS citing_country, b.country AS cited_country, count(*) AS citation_count
FROM np JOIN latest a ON a.patent = np.citing JOIN latest b ON b.patent = np.cited
GROUP BY 1, 2"""

UNMATCHED_CITATIONS_SQL = f"""WITH {_FIELDS}, {_PAIRS}, {_NUMERIC},
known AS (SELECT DISTINCT try_cast(f[1] AS BIGINT) AS patent FROM pf WHERE try_cast(f[1] AS BIGINT) IS NOT NULL)
SELECT cited, count(*) AS citation_count FROM np
WHERE cited IS NOT NULL AND cited NOT IN (SELECT patent FROM known) GROUP BY cited"""

CITATION_HOP_DISTANCES_SQL = f"""WITH RECURSIVE {_PAIRS}, {_NUMERIC},
e AS (SELECT DISTINCT cited AS src, citing AS dst FROM np WHERE citing IS NOT NULL AND cited IS NOT NULL),
seed AS (SELECT cited AS id FROM np WHERE citing IS NOT NULL AND cited IS NOT NULL
         GROUP BY cited ORDER BY count(*) DESC, cited LIMIT 1),
walk(id, d) AS (
  SELECT id, 0 FROM seed
  UNION
  SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.d < 64)
SELECT id AS patent, CAST(min(d) AS INTEGER) AS hops FROM walk GROUP BY id"""

CITATIONS_MADE_VS_RECORDED_SQL = f"""WITH {_FIELDS}, {_LATEST}, {_PAIRS},
made AS (SELECT {_num('citing')} AS patent, count(*) AS n FROM cp WHERE {_num('citing')} IS NOT NULL GROUP BY 1)
SELECT latest.patent, latest.cmade AS recorded_cmade, coalesce(made.n, 0) AS counted_citations,
  coalesce(made.n, 0) - latest.cmade AS difference
FROM latest LEFT JOIN made USING (patent)"""

CITATION_YEAR_FLOWS_SQL = f"""WITH {_FIELDS}, {_PAIRS}, {_NUMERIC},
py AS (SELECT line_id, {_typed('patent')}, {_typed('gyear')} FROM pf),
years AS (SELECT patent, arg_max(gyear, line_id) AS gyear FROM py WHERE patent IS NOT NULL GROUP BY patent)
SELECT a.gyear AS citing_gyear, b.gyear AS cited_gyear, count(*) AS citation_count
FROM np JOIN years a ON a.patent = np.citing JOIN years b ON b.patent = np.cited
GROUP BY 1, 2"""

_LINKS = f"""
link AS (SELECT DISTINCT citing, cited FROM np WHERE citing IS NOT NULL AND cited IS NOT NULL),
size AS (SELECT cited, count(*) AS n FROM link GROUP BY cited)"""

RELATED_PATENTS_SQL = f"""WITH {_PAIRS}, {_NUMERIC}, {_LINKS},
shared AS (SELECT a.cited AS a, b.cited AS b, count(*) AS n FROM link a JOIN link b ON a.citing = b.citing AND a.cited <> b.cited GROUP BY 1, 2),
near AS (SELECT a, b, shared.n AS shared_citing, shared.n / (x.n + y.n - shared.n) AS similarity
  FROM shared JOIN size x ON x.cited = a JOIN size y ON y.cited = b)
SELECT a AS patent, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank, b AS related_patent, shared_citing, similarity
FROM near QUALIFY rank <= 10"""

PATENT_DISRUPTION_SCORES_SQL = f"""WITH {_PAIRS}, {_NUMERIC}, {_LINKS},
other AS (SELECT citing, cited FROM link WHERE citing <> cited),
follower AS (SELECT cited AS patent, citing AS later, 1 AS direct, 0 AS sharing FROM other WHERE citing > cited
  UNION ALL SELECT DISTINCT a.citing, b.citing, 0, 1 FROM other a JOIN other b ON a.cited = b.cited AND b.citing > a.citing),
kind AS (SELECT patent, later, max(direct) AS direct, max(sharing) AS sharing FROM follower GROUP BY 1, 2),
n AS (SELECT patent, count(*) FILTER (sharing = 0) AS x, count(*) FILTER (direct = 1 AND sharing = 1) AS y, count(*) FILTER (direct = 0) AS z FROM kind GROUP BY 1)
SELECT patent, coalesce(x, 0) AS citing_only, coalesce(y, 0) AS citing_both, coalesce(z, 0) AS sources_only, (x - y) / (x + y + z) AS disruption
FROM (SELECT DISTINCT citing AS patent FROM other) LEFT JOIN n USING (patent)"""

PATENT_CITATION_INDICATORS_SQL = f"""WITH {_FIELDS}, {_PAIRS}, {_NUMERIC},
cur AS (
  SELECT patent, arg_max(struct_pack(c := nclass, y := gyear), line_id) AS v
  FROM (SELECT line_id, {_typed('patent')}, {_typed('nclass')}, {_typed('gyear')} FROM pf) WHERE patent IS NOT NULL GROUP BY 1),
kept AS (SELECT citing, cited, a.v.c AS citing_class, b.v.c AS cited_class, a.v.y - b.v.y AS lag
  FROM np JOIN cur a ON a.patent = citing JOIN cur b ON b.patent = cited),
made AS (SELECT citing AS patent, count(*) AS n, avg(lag) AS lag FROM kept GROUP BY 1),
received AS (SELECT cited AS patent, count(*) AS n, avg(lag) AS lag FROM kept GROUP BY 1),
original AS (SELECT patent, 1 - sum(k * k) / (sum(k) * sum(k)) AS x
  FROM (SELECT citing AS patent, CAST(count(*) AS DOUBLE) AS k FROM kept WHERE cited_class IS NOT NULL GROUP BY 1, cited_class) GROUP BY 1),
general AS (SELECT patent, 1 - sum(k * k) / (sum(k) * sum(k)) AS x
  FROM (SELECT cited AS patent, CAST(count(*) AS DOUBLE) AS k FROM kept WHERE citing_class IS NOT NULL GROUP BY 1, citing_class) GROUP BY 1)
SELECT patent, coalesce(made.n, 0) AS citations_made, coalesce(received.n, 0) AS citations_received, original.x AS originality, general.x AS generality,
  made.lag AS mean_backward_lag, received.lag AS mean_forward_lag
FROM cur LEFT JOIN made USING (patent) LEFT JOIN received USING (patent) LEFT JOIN original USING (patent) LEFT JOIN general USING (patent)"""
