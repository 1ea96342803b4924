"""Reference SQL, in DuckDB's dialect, for the jobs of this package run with their defaults.

Each constant states what one job returns over views named after the data folder's tables
(``price_lines``, ``favourites``, ...). They are written independently of the Spark code,
from the rules the jobs implement, and the tests compare the two. Dashboard defaults: as of
midnight after the latest stored report, the last 7 days, the favourites of the user on the
first favourites row as yard filter.
"""

from __future__ import annotations

# Characters trimmed as white space (Python's str.strip() set), as an RE2 class.
WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _label_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END"
    )


_SLOTS = ", ".join(f"favourite_{i}" for i in range(1, 6))

DASHBOARD_CTES = f"""
first_row AS (SELECT * FROM favourites ORDER BY row_no LIMIT 1),
fav_yards AS (
  SELECT y FROM (SELECT unnest([{_SLOTS}]) AS y FROM first_row) WHERE y IS NOT NULL AND y <> ''
),
norm AS (
  SELECT coalesce({_trim('saleyard')}, 'nan') AS saleyard, report_date,
         coalesce({_trim('category')}, 'nan') AS category,
         coalesce({_trim('weight_range')}, 'nan') AS weight_range,
         coalesce({_trim('sale_prefix')}, 'nan') AS sale_prefix,
         head_count, head_change, min_lwt_ckg, max_lwt_ckg, avg_lwt_ckg, avg_lwt_change,
         min_per_head, max_per_head, avg_per_head
  FROM price_lines
),
bounds AS (SELECT max(report_date) - 6 AS first_date, max(report_date) AS last_date FROM price_lines),
yard_ok AS (
  SELECT n.* FROM norm n
  WHERE (SELECT count(*) FROM fav_yards) = 0 OR n.saleyard IN (SELECT y FROM fav_yards)
),
sel AS (SELECT * FROM yard_ok WHERE report_date >= (SELECT first_date FROM bounds))
"""

SUMS = """
  coalesce(sum(head_count), 0) AS h,
  coalesce(sum(CASE WHEN avg_lwt_ckg <> 0 THEN avg_per_head / avg_lwt_ckg * head_count END), 0) AS lw,
  coalesce(sum(CASE WHEN avg_lwt_ckg <> 0 THEN avg_lwt_ckg * head_count END), 0) AS ck,
  coalesce(sum(avg_per_head * head_count), 0) AS dl,
  count(*) AS n
"""

METRICS = """
  CAST(CASE WHEN h <> 0 THEN lw / h * 100 ELSE 0 END AS DOUBLE) AS av_lw,
  CAST(CASE WHEN h <> 0 THEN ck / h / 100 ELSE 0 END AS DOUBLE) AS av_ckg_lw,
  CAST(CASE WHEN h <> 0 THEN dl / h ELSE 0 END AS DOUBLE) AS av_per_head
"""

LINE_COLS = (
    "saleyard, report_date, category, weight_range, sale_prefix, head_count, head_change, "
    "min_lwt_ckg, max_lwt_ckg, avg_lwt_ckg, avg_lwt_change, min_per_head, max_per_head, avg_per_head"
)

_KEYS = ("saleyard", "report_date", "category", "weight_range", "sale_prefix")

NORMALIZED_LINES = f"WITH {DASHBOARD_CTES} SELECT * FROM norm"

USER_FAVOURITES = f"""
WITH firsts AS (
  SELECT * FROM favourites QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY row_no) = 1
),
slots AS (
  {' UNION ALL '.join(f'SELECT "user", {i} AS slot, favourite_{i} AS y FROM firsts' for i in range(1, 6))}
)
SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY slot) AS INTEGER) AS pos, y AS saleyard
FROM slots WHERE y IS NOT NULL AND y <> ''
"""

SELECTION_LINES = f"WITH {DASHBOARD_CTES} SELECT * FROM sel"

MARKET_SUMMARY = f"""
WITH {DASHBOARD_CTES},
grp AS (
  SELECT weight_range, false AS is_total, {SUMS} FROM sel GROUP BY weight_range
  UNION ALL
  SELECT 'Grand Total' AS weight_range, true AS is_total, {SUMS} FROM sel HAVING count(*) > 0
)
SELECT CAST(row_number() OVER (ORDER BY is_total, weight_range) AS INTEGER) AS pos, weight_range, is_total, {METRICS}
FROM grp
"""

SUMMARY_TABLE_TEXT = f"""
SELECT pos, weight_range, is_total,
       format('{{:,.2f}}', av_lw) AS av_lw, format('{{:,.2f}}', av_ckg_lw) AS av_ckg_lw,
       format('{{:,.2f}}', av_per_head) AS av_per_head
FROM ({MARKET_SUMMARY})
"""

SUMMARY_ALL_RANGES = f"""
WITH {DASHBOARD_CTES},
ranges AS (SELECT * FROM (VALUES (7), (30), (60), (90), (180)) t(days)),
rs AS (
  SELECT r.days, y.* FROM yard_ok y JOIN ranges r
    ON y.report_date >= (SELECT last_date FROM bounds) - (r.days - 1)
),
grp AS (
  SELECT days, weight_range, false AS is_total, {SUMS} FROM rs GROUP BY days, weight_range
  UNION ALL
  SELECT days, 'Grand Total' AS weight_range, true AS is_total, {SUMS} FROM rs GROUP BY days
)
SELECT CAST(days AS INTEGER) AS days,
       CAST(row_number() OVER (PARTITION BY days ORDER BY is_total, weight_range) AS INTEGER) AS pos,
       weight_range, is_total, {METRICS}
FROM grp
"""

SUMMARY_PER_USER = f"""
WITH {DASHBOARD_CTES},
users AS (SELECT DISTINCT "user" FROM favourites),
firsts AS (SELECT * FROM favourites QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY row_no) = 1),
uy AS (
  SELECT DISTINCT "user", y FROM (SELECT "user", unnest([{_SLOTS}]) AS y FROM firsts)
  WHERE y IS NOT NULL AND y <> ''
),
win AS (SELECT * FROM norm WHERE report_date >= (SELECT first_date FROM bounds)),
ul AS (
  SELECT u."user", w.* FROM uy u JOIN win w ON w.saleyard = u.y
  UNION ALL
  SELECT u."user", w.* FROM users u CROSS JOIN win w WHERE u."user" NOT IN (SELECT "user" FROM uy)
),
grp AS (
  SELECT "user", weight_range, false AS is_total, {SUMS} FROM ul GROUP BY "user", weight_range
  UNION ALL
  SELECT "user", 'Grand Total' AS weight_range, true AS is_total, {SUMS} FROM ul GROUP BY "user"
)
SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY is_total, weight_range) AS INTEGER) AS pos,
       weight_range, is_total, {METRICS}
FROM grp
"""

YARD_CATEGORY_SUMMARY = f"""
WITH {DASHBOARD_CTES},
grp AS (SELECT saleyard, category, {SUMS} FROM sel GROUP BY saleyard, category)
SELECT saleyard, category, n AS lines, CAST(h AS DOUBLE) AS heads, {METRICS} FROM grp
"""

FACET_OPTIONS = f"""
WITH {DASHBOARD_CTES},
w AS (SELECT * FROM norm WHERE report_date >= (SELECT first_date FROM bounds)),
opts AS (
  SELECT 'saleyard' AS facet, saleyard AS value FROM w
  UNION SELECT 'saleyard', y FROM fav_yards
  UNION SELECT 'category', category FROM sel
  UNION SELECT 'weight_range', weight_range FROM sel
  UNION SELECT 'sale_prefix', sale_prefix FROM sel
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS pos
FROM opts WHERE value IS NOT NULL
"""

REPORTS_USED = f"""
WITH {DASHBOARD_CTES}
SELECT saleyard, string_agg(strftime(report_date, '%-d %B %Y'), ', ' ORDER BY report_date) AS report_dates
FROM (SELECT DISTINCT saleyard, report_date FROM sel)
GROUP BY saleyard
"""


def _weekly(by: str) -> str:
    keys = f"week, {by}" if by else "week"
    return f"""
WITH {DASHBOARD_CTES},
hist AS (
  SELECT CAST(date_trunc('week', report_date) AS DATE) AS week, * FROM yard_ok
  WHERE report_date >= DATE '2024-01-01'
),
grp AS (SELECT {keys}, weight_range, {SUMS} FROM hist GROUP BY ALL)
SELECT {keys}, weight_range, {METRICS} FROM grp
WHERE h <> 0 AND EXISTS (SELECT 1 FROM sel)
"""


WEEKLY_TREND = _weekly("")
WEEKLY_TREND_BY_YARD = _weekly("saleyard")

EXPORT_REPORT = f"""
WITH {DASHBOARD_CTES}
SELECT * FROM norm
WHERE report_date IN (SELECT report_date FROM sel) AND saleyard IN (SELECT saleyard FROM sel)
"""

DASHBOARD_REFRESH = MARKET_SUMMARY

CLEAN_LISTING_CTES = f"""
t AS (
  SELECT run_id, yard_pos, {_trim('saleyard')} AS saleyard, date_pos, {_trim('raw_date')} AS raw_date
  FROM site_listing
),
y AS (
  SELECT * FROM t WHERE saleyard <> ''
  QUALIFY yard_pos = min(yard_pos) OVER (PARTITION BY run_id, saleyard)
),
l AS (
  SELECT * FROM y WHERE raw_date <> ''
  QUALIFY date_pos = min(date_pos) OVER (PARTITION BY run_id, yard_pos, raw_date)
),
clean AS (
  SELECT run_id, yard_pos, saleyard, date_pos, raw_date, {_label_date('raw_date')} AS report_date FROM l
),
ledger AS (
  SELECT {_trim('saleyard')} AS saleyard, {_label_date(_trim('report_date'))} AS report_date FROM fetch_ledger
),
walk AS (
  SELECT *,
    first_value(raw_date) OVER (PARTITION BY run_id, yard_pos ORDER BY date_pos) AS first_label,
    min(CASE WHEN report_date <= DATE '2024-01-01' THEN date_pos END)
      OVER (PARTITION BY run_id, yard_pos) AS stop
  FROM clean
),
pending AS (
  SELECT * FROM walk w
  WHERE first_label <> '(Blank)' AND (stop IS NULL OR date_pos < stop) AND report_date IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM ledger g WHERE g.saleyard = w.saleyard AND g.report_date = w.report_date
    )
)
"""

LISTING_OUT = "run_id, yard_pos, saleyard, date_pos, raw_date, report_date"

CLEAN_LISTING = f"WITH {CLEAN_LISTING_CTES} SELECT {LISTING_OUT} FROM clean"

LISTING_YARD_ORDER = f"""
SELECT run_id, saleyard, first_pos,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY first_pos, saleyard) AS INTEGER) AS ordinal
FROM (
  SELECT run_id, {_trim('saleyard')} AS saleyard, min(yard_pos) AS first_pos
  FROM site_listing WHERE {_trim('saleyard')} <> '' GROUP BY 1, 2
)
"""

PLAN_FETCHES = f"WITH {CLEAN_LISTING_CTES} SELECT {LISTING_OUT} FROM pending"

PLAN_FETCHES_CARRY_OVER = f"""
WITH RECURSIVE {CLEAN_LISTING_CTES},
ys AS (
  SELECT run_id, yard_pos, any_value(first_label) AS first_label, arg_max(raw_date, date_pos) AS last_label,
         row_number() OVER (PARTITION BY run_id ORDER BY yard_pos) AS k
  FROM pending GROUP BY run_id, yard_pos
),
fold AS (
  SELECT run_id, CAST(0 AS BIGINT) AS k, '' AS state, CAST(NULL AS INTEGER) AS yard_pos, false AS kept
  FROM (SELECT DISTINCT run_id FROM ys)
  UNION ALL
  SELECT y.run_id, y.k,
         CASE WHEN y.first_label = f.state THEN f.state ELSE y.last_label END,
         y.yard_pos, y.first_label <> f.state
  FROM fold f JOIN ys y ON y.run_id = f.run_id AND y.k = f.k + 1
)
SELECT p.run_id, p.yard_pos, p.saleyard, p.date_pos, p.raw_date, p.report_date
FROM pending p JOIN fold f ON f.run_id = p.run_id AND f.yard_pos = p.yard_pos AND f.kept
"""

LATEST_LANDED_CTE = """
cand AS (
  SELECT r.request_id, l.file_name, l.modified_at,
         row_number() OVER (PARTITION BY r.request_id ORDER BY l.modified_at DESC, l.file_name DESC) AS rn
  FROM fetch_requests r JOIN landed_files l ON l.request_id = r.request_id
  WHERE (ends_with(l.file_name, '.csv') OR ends_with(l.file_name, '.xlsx'))
    AND l.modified_at > r.started_at - INTERVAL 1 SECOND
),
partial AS (SELECT DISTINCT request_id FROM landed_files WHERE ends_with(file_name, '.crdownload')),
latest AS (
  SELECT r.request_id, r.saleyard, r.report_date, c.file_name, c.modified_at,
         replace(r.saleyard, ' ', '_') || '_' || strftime(r.report_date, '%d-%m-%Y')
           || regexp_extract(c.file_name, '\\.[^./]*$') AS target_name
  FROM fetch_requests r JOIN cand c ON c.request_id = r.request_id AND c.rn = 1
  WHERE r.request_id NOT IN (SELECT request_id FROM partial)
)
"""

LATEST_LANDED = f"WITH {LATEST_LANDED_CTE} SELECT * FROM latest"

FETCH_OUTCOMES = f"""
WITH {LATEST_LANDED_CTE},
stale AS (
  SELECT DISTINCT r.request_id FROM fetch_requests r JOIN landed_files l ON l.request_id = r.request_id
  WHERE (ends_with(l.file_name, '.csv') OR ends_with(l.file_name, '.xlsx'))
    AND NOT (l.modified_at > r.started_at - INTERVAL 1 SECOND)
),
counts AS (SELECT request_id, count(*) AS n FROM landed_files GROUP BY request_id)
SELECT r.request_id, r.saleyard, r.report_date,
  CASE WHEN r.request_id IN (SELECT request_id FROM partial) THEN 'partial'
       WHEN lt.request_id IS NOT NULL THEN 'saved_' || substr(regexp_extract(lt.file_name, '\\.[^./]*$'), 2)
       WHEN r.request_id IN (SELECT request_id FROM stale) THEN 'stale'
       ELSE 'none' END AS outcome,
  CAST(coalesce(c.n, 0) AS BIGINT) AS files
FROM fetch_requests r
LEFT JOIN latest lt ON lt.request_id = r.request_id
LEFT JOIN counts c ON c.request_id = r.request_id
"""

RECORD_DOWNLOADS = f"""
WITH {LATEST_LANDED_CTE}
SELECT DISTINCT saleyard, report_date FROM (
  SELECT {_trim('saleyard')} AS saleyard, {_label_date(_trim('report_date'))} AS report_date FROM fetch_ledger
  UNION ALL
  SELECT saleyard, report_date FROM latest
)
"""

UNLOADED_DOWNLOADS = f"""
WITH ledger AS (
  SELECT DISTINCT {_trim('saleyard')} AS saleyard, {_label_date(_trim('report_date'))} AS report_date
  FROM fetch_ledger
)
SELECT saleyard, report_date FROM ledger g
WHERE report_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM price_lines p WHERE {_trim('p.saleyard')} = g.saleyard AND p.report_date = g.report_date
)
"""

REPORT_COVERAGE = f"""
SELECT {_trim('saleyard')} AS saleyard, count(*) AS lines,
       count(*) FILTER (WHERE report_date IS NULL) AS null_date_lines,
       count(DISTINCT report_date) AS reports, min(report_date) AS first_date, max(report_date) AS last_date
FROM price_lines GROUP BY 1
"""

DUPLICATE_LINES = f"""
SELECT {LINE_COLS}, count(*) AS copies FROM price_lines GROUP BY ALL HAVING count(*) > 1
"""

CONFLICTING_LINES = f"""
WITH versions AS (
  SELECT saleyard, report_date, category, weight_range, sale_prefix, count(*) AS versions
  FROM (SELECT DISTINCT * FROM price_lines) GROUP BY ALL
),
lines AS (
  SELECT saleyard, report_date, category, weight_range, sale_prefix, count(*) AS lines,
         min(avg_per_head) AS min_avg_per_head, max(avg_per_head) AS max_avg_per_head
  FROM price_lines GROUP BY ALL
)
SELECT v.saleyard, v.report_date, v.category, v.weight_range, v.sale_prefix, v.versions, l.lines,
       l.min_avg_per_head, l.max_avg_per_head
FROM versions v JOIN lines l
  ON v.saleyard IS NOT DISTINCT FROM l.saleyard AND v.report_date IS NOT DISTINCT FROM l.report_date
 AND v.category IS NOT DISTINCT FROM l.category AND v.weight_range IS NOT DISTINCT FROM l.weight_range
 AND v.sale_prefix IS NOT DISTINCT FROM l.sale_prefix
WHERE v.versions >= 2
"""

CATEGORY_SHEET_LABELS = """
WITH c AS (SELECT DISTINCT category FROM price_lines WHERE category IS NOT NULL)
SELECT category, substring(category, 1, 31) AS label,
       count(*) OVER (PARTITION BY substring(category, 1, 31)) > 1 AS shared
FROM c
"""

CATALOG_CTES = """
named AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM report_files),
flags AS (
  SELECT *, ends_with(file_name, '.csv') AND NOT starts_with(file_name, 'combined') AS taken,
         substr(file_name, length(file_name) - 13, 10) AS date_text
  FROM named
),
catalog AS (
  SELECT path, file_name, taken, modified_at, content,
    CASE WHEN taken AND length(file_name) > 15 THEN
      {yard} END AS saleyard,
    CASE WHEN taken AND length(file_name) > 15 AND regexp_full_match(date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
      THEN CAST(try_strptime(date_text, '%d-%m-%Y') AS DATE) END AS report_date
  FROM flags
)
""".format(yard=_trim("replace(left(file_name, length(file_name) - 15), '_', ' ')"))

INBOX_CATALOG = f"WITH {CATALOG_CTES} SELECT path, file_name, taken, saleyard, report_date FROM catalog"

_KNOWN = [
    "Category", "Weight Range", "Sale Prefix", "Head Count", "Head Change", "Min Lwt c/kg",
    "Max Lwt c/kg", "Avg Lwt c/kg", "Avg Lwt Change", "Min $/Head", "Max $/Head", "Avg $/Head",
]
_KNOWN_LIST = "[" + ", ".join(f"'{n}'" for n in _KNOWN) + "]"
_DIMS = ["category", "weight_range", "sale_prefix"]
_MEASURES = [
    "head_count", "head_change", "min_lwt_ckg", "max_lwt_ckg", "avg_lwt_ckg", "avg_lwt_change",
    "min_per_head", "max_per_head", "avg_per_head",
]
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _field(name: str) -> str:
    return f"CASE WHEN coalesce(list_position(header, '{name}'), 0) > 0 THEN fields[list_position(header, '{name}')] END"


_PROJECTED = ",\n".join(
    (f"nullif({_field(n)}, '') AS {c}" if c in _DIMS else
     f"CASE WHEN regexp_full_match({_field(n)}, '{_NUMBER}') THEN CAST({_field(n)} AS DOUBLE) END AS {c}")
    for n, c in zip(_KNOWN, _DIMS + _MEASURES)
)

PARSE_CTES = f"""
{CATALOG_CTES},
decoded AS (SELECT *, TRY(decode(content)) AS txt FROM catalog WHERE taken),
split AS (
  SELECT *, CASE WHEN txt IS NOT NULL THEN string_split_regex(regexp_replace(txt, '^\\x{{feff}}', ''), '\\r\\n|\\r|\\n') END AS lines
  FROM decoded
),
headed AS (
  SELECT *, CAST(coalesce(list_position(list_transform(lines, lambda x: starts_with({_trim('x')}, 'Category,')), true), 0) AS INTEGER) AS hl
  FROM split
),
afters AS (
  SELECT *, CASE WHEN hl > 0 THEN string_split({_trim('lines[hl]')}, ',') END AS header,
            CASE WHEN hl > 0 THEN lines[hl + 1:] END AS after
  FROM headed
),
stops AS (
  SELECT *, coalesce(list_position(list_transform(after, lambda x: regexp_full_match(x, '{WS}*')), true), 0) AS stop
  FROM afters
),
bodies AS (SELECT *, CASE WHEN stop > 0 THEN after[1:stop - 1] ELSE after END AS body FROM stops),
checked AS (
  SELECT *, CASE
    WHEN length(file_name) <= 15 THEN 'short_name'
    WHEN report_date IS NULL THEN 'bad_date'
    WHEN txt IS NULL THEN 'bad_encoding'
    WHEN hl = 0 THEN 'no_table'
    WHEN NOT coalesce(list_bool_or(list_transform(body, lambda x: len(string_split({_trim('x')}, ',')) >= len(header))), false)
      THEN 'no_rows'
  END AS reason
  FROM bodies
),
body_rows AS (
  SELECT path, saleyard, report_date, header, hl, unnest(body) AS line, generate_subscripts(body, 1) AS i
  FROM checked WHERE reason IS NULL
),
parsed AS (
  SELECT path, CAST(hl + i AS INTEGER) AS line_no, saleyard, report_date,
{_PROJECTED}
  FROM (SELECT *, string_split({_trim('line')}, ',') AS fields FROM body_rows)
  WHERE len(fields) >= len(header)
)
"""

PARSE_REPORTS = f"WITH {PARSE_CTES} SELECT * FROM parsed"

REJECT_REPORTS = f"WITH {PARSE_CTES} SELECT path, file_name, reason FROM checked WHERE reason IS NOT NULL"

REPORT_PARSE_PROFILE = f"""
WITH {PARSE_CTES}
SELECT path, hl AS header_line, header, CAST(len(body) AS INTEGER) AS body_lines,
  CAST(len(list_filter(body, lambda x: len(string_split({_trim('x')}, ',')) >= len(header))) AS INTEGER) AS kept,
  CAST(len(body) - len(list_filter(body, lambda x: len(string_split({_trim('x')}, ',')) >= len(header))) AS INTEGER)
    AS dropped_short,
  CAST(len(list_filter(body, lambda x: len(string_split({_trim('x')}, ',')) > len(header))) AS INTEGER) AS cut_long,
  list_filter({_KNOWN_LIST}, lambda n: NOT list_contains(header, n)) AS missing,
  list_filter(header, lambda f: NOT list_contains({_KNOWN_LIST}, f)) AS extra
FROM checked WHERE reason IS NULL OR reason = 'no_rows'
"""

REPORT_DELIVERY_LAG = f"""
WITH {PARSE_CTES}
SELECT path, saleyard, report_date, CAST(timezone('UTC', modified_at) AS DATE) AS landed_on,
       CAST(CAST(timezone('UTC', modified_at) AS DATE) - report_date AS INTEGER) AS lag_days
FROM checked WHERE reason IS NULL
"""

REDELIVERED_FILES = """
SELECT regexp_extract(path, '[^/]*$') AS file_name, count(*) AS deliveries, count(DISTINCT content) AS versions,
       min(modified_at) AS first_at, max(modified_at) AS last_at
FROM report_files GROUP BY 1 HAVING count(*) >= 2
"""

INGEST_REPORTS = f"""
WITH {PARSE_CTES}
SELECT DISTINCT * FROM (
  SELECT {LINE_COLS} FROM price_lines
  UNION ALL
  SELECT {LINE_COLS} FROM parsed
)
"""

DAILY_UPDATE = (
    f"WITH merged AS ({INGEST_REPORTS}), {SUMMARY_PER_USER.strip().removeprefix('WITH').replace('price_lines', 'merged')}"
)

REPLACE_REPORTS = f"""
WITH {PARSE_CTES},
delivered AS (
  SELECT p.saleyard, p.report_date, p.path FROM parsed p JOIN report_files f USING (path)
  GROUP BY p.saleyard, p.report_date, p.path, f.modified_at
  QUALIFY row_number() OVER (PARTITION BY p.saleyard, p.report_date ORDER BY f.modified_at DESC, p.path DESC) = 1
)
SELECT DISTINCT * FROM (
  SELECT {LINE_COLS} FROM price_lines l WHERE NOT EXISTS (
    SELECT 1 FROM delivered d WHERE d.saleyard = {_trim('l.saleyard')} AND d.report_date = l.report_date
  )
  UNION ALL
  SELECT {LINE_COLS} FROM parsed WHERE path IN (SELECT path FROM delivered)
)
"""

REFRESH_PRICE_TOTALS = f"""
WITH merged AS ({INGEST_REPORTS})
SELECT {", ".join(f"coalesce({_trim(c)}, 'nan') AS {c}" if c != "report_date" else c for c in _KEYS)},
  count(*) AS lines, coalesce(sum(head_count), 0) AS heads,
  coalesce(100 * sum(CASE WHEN avg_lwt_ckg <> 0 THEN avg_per_head / avg_lwt_ckg * head_count END), 0) AS sum_lw,
  coalesce(sum(avg_lwt_ckg * head_count) / 100, 0) AS sum_ckg_lw, coalesce(sum(avg_per_head * head_count), 0) AS sum_per_head
FROM merged GROUP BY 1, 2, 3, 4, 5
"""

_OWN_LINES = LINE_COLS.removeprefix("saleyard, ")

LINE_HISTORY = f"""
WITH {PARSE_CTES},
files AS (
  SELECT *, row_number() OVER w AS v, lead(modified_at) OVER w AS next_at
  FROM (SELECT DISTINCT {_trim('saleyard')} AS yard, report_date AS day, path, modified_at FROM parsed JOIN report_files USING (path))
  WINDOW w AS (PARTITION BY yard, day ORDER BY modified_at, path)
),
held AS (
  SELECT DISTINCT yard AS saleyard, {_OWN_LINES}, v, modified_at AS since, next_at FROM parsed JOIN files USING (path)
  UNION ALL
  SELECT DISTINCT {_trim('l.saleyard')}, {_OWN_LINES}, 0, NULL, f.modified_at
  FROM price_lines l LEFT JOIN files f ON f.yard = {_trim('l.saleyard')} AND f.day = l.report_date AND f.v = 1
),
runs AS (SELECT *, v - row_number() OVER (PARTITION BY {LINE_COLS} ORDER BY v) AS run FROM held)
SELECT {LINE_COLS}, (array_agg(since ORDER BY v))[1] AS valid_from, (array_agg(next_at ORDER BY v DESC))[1] AS valid_to
FROM runs GROUP BY {LINE_COLS}, run
"""

_ARRIVED = f"""
SELECT {_trim('saleyard')} AS saleyard, report_date FROM price_lines WHERE report_date IS NOT NULL
UNION SELECT {_trim('saleyard')}, report_date FROM parsed
"""

REPAIR_LEDGER = (
    f"WITH {PARSE_CTES}, arrived AS ({_ARRIVED}), repaired AS (SELECT saleyard, strftime(report_date, '%d/%m/%Y') AS report_date FROM arrived), "
    + PLAN_FETCHES.strip().removeprefix("WITH").replace("fetch_ledger", "repaired")
)

TRACK_REPORTS = f"""
WITH {PARSE_CTES}, {CLEAN_LISTING_CTES},
known AS (
  SELECT saleyard, report_date, 1 AS listed, 0 AS fetched, 0 AS deliveries, 0 AS rejected, 0 AS lines FROM clean
  UNION ALL SELECT {_trim('saleyard')}, {_label_date(_trim('report_date'))}, 0, 1, 0, 0, 0 FROM fetch_ledger
  UNION ALL SELECT DISTINCT ON (path) {_trim('saleyard')}, report_date, 0, 0, 1, 0, 0 FROM parsed
  UNION ALL SELECT {_trim('saleyard')}, report_date, 0, 0, 0, 1, 0 FROM checked WHERE reason IS NOT NULL
  UNION ALL SELECT {_trim('saleyard')}, report_date, 0, 0, 0, 0, 1 FROM price_lines
)
SELECT saleyard, report_date, max(listed) = 1 AS listed, max(fetched) = 1 AS fetched, CAST(sum(deliveries) AS BIGINT) AS deliveries,
  CAST(sum(rejected) AS BIGINT) AS rejected, CAST(sum(lines) AS BIGINT) AS lines
FROM known WHERE report_date IS NOT NULL GROUP BY 1, 2
"""

_NUMBERS = {c: f"CASE WHEN NOT isnan({c}) THEN {c} END" for c in _MEASURES}
_OUT_OF_ORDER = " OR ".join(
    f"coalesce({_NUMBERS[f'{a}_{unit}']} > {_NUMBERS[f'{b}_{unit}']}, false)"
    for unit in ("lwt_ckg", "per_head")
    for a, b in (("min", "avg"), ("avg", "max"), ("min", "max"))
)

LINE_AUDIT = f"""
SELECT * FROM (
  SELECT {LINE_COLS}, list_filter([
    CASE WHEN report_date IS NULL THEN 'no_date' END,
    CASE WHEN ({_NUMBERS['head_count']}) IS NULL THEN 'no_heads' END,
    CASE WHEN ({_NUMBERS['head_count']}) > 0
      AND (({_NUMBERS['avg_lwt_ckg']}) IS NULL OR ({_NUMBERS['avg_per_head']}) IS NULL) THEN 'no_price' END,
    CASE WHEN avg_lwt_ckg = 0 AND ({_NUMBERS['avg_per_head']}) > 0 THEN 'zero_ckg' END,
    CASE WHEN {_OUT_OF_ORDER} THEN 'disorder' END
  ], lambda p: p IS NOT NULL) AS problems
  FROM price_lines
) WHERE len(problems) > 0
"""

HEAD_CHANGE_TREND = f"""
SELECT {_trim('saleyard')} AS saleyard, CAST(date_trunc('week', report_date) AS DATE) AS week,
       sum(head_change) AS head_change, coalesce(sum(head_count), 0) AS heads
FROM price_lines WHERE report_date IS NOT NULL GROUP BY 1, 2
"""

_CSV_TEXT = ", ".join(f"nullif({c}, '') AS {c}" for c in _DIMS)
_CSV_MEASURES = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in _MEASURES)

EXPORT_CSV_STORE = f"""
SELECT nullif(saleyard, '') AS saleyard, strftime(report_date, '%d/%m/%Y') AS report_date, {_CSV_TEXT}, {_CSV_MEASURES}
FROM price_lines
"""

PRICE_MOVEMENT = f"""
WITH {DASHBOARD_CTES},
sales AS (
  SELECT saleyard, category, weight_range, report_date, {SUMS}
  FROM norm WHERE report_date IS NOT NULL
  GROUP BY saleyard, category, weight_range, report_date
),
priced AS (
  SELECT saleyard, category, weight_range, report_date, h AS heads, CAST(dl / h AS DOUBLE) AS av_per_head
  FROM sales WHERE h <> 0
)
SELECT *, lag(report_date) OVER w AS prev_date, lag(av_per_head) OVER w AS prev_av_per_head,
       av_per_head - lag(av_per_head) OVER w AS change,
       CASE WHEN lag(av_per_head) OVER w <> 0
            THEN (av_per_head - lag(av_per_head) OVER w) / lag(av_per_head) OVER w * 100 END AS change_pct
FROM priced
WINDOW w AS (PARTITION BY saleyard, category, weight_range ORDER BY report_date)
"""

LATE_REPORTS = f"""
SELECT saleyard, count(*) AS files, count(*) FILTER (WHERE lag_days > 7) AS late_files,
       CAST(count(*) FILTER (WHERE lag_days > 7) AS DOUBLE) / count(*) AS late_share,
       max(lag_days) AS max_lag_days, avg(lag_days) AS mean_lag_days
FROM ({REPORT_DELIVERY_LAG}) delivery
GROUP BY saleyard
"""

MISSING_SALE_DATES = f"""
WITH {DASHBOARD_CTES},
reports AS (SELECT DISTINCT saleyard, report_date FROM norm WHERE report_date IS NOT NULL),
per_yard AS (SELECT saleyard, count(*) AS yard_sales FROM reports GROUP BY saleyard),
per_day AS (
  SELECT saleyard, isodow(report_date) AS dow, count(*) AS sales,
         min(report_date) AS first_sale, max(report_date) AS last_sale
  FROM reports GROUP BY saleyard, isodow(report_date)
),
regular AS (
  SELECT p.* FROM per_day p JOIN per_yard y USING (saleyard)
  WHERE p.sales >= 2 AND p.sales >= y.yard_sales * 0.25
),
expected AS (
  SELECT saleyard, CAST(unnest(generate_series(first_sale, last_sale, INTERVAL 7 DAY)) AS DATE) AS expected_date
  FROM regular
)
SELECT e.saleyard, dayname(e.expected_date) AS weekday, e.expected_date
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.saleyard = e.saleyard AND r.report_date = e.expected_date)
"""

CATEGORY_MIX = f"""
WITH {DASHBOARD_CTES},
per_category AS (
  SELECT saleyard, CAST(date_trunc('week', report_date) AS DATE) AS week, category,
         coalesce(sum(head_count), 0) AS heads
  FROM norm WHERE report_date IS NOT NULL
  GROUP BY saleyard, date_trunc('week', report_date), category
)
SELECT *, CASE WHEN sum(heads) OVER (PARTITION BY saleyard, week) <> 0
               THEN heads / sum(heads) OVER (PARTITION BY saleyard, week) END AS share
FROM per_category
"""

PRICE_SPREAD = f"""
WITH {DASHBOARD_CTES},
sums AS (
  SELECT CAST(date_trunc('week', report_date) AS DATE) AS week, weight_range,
         coalesce(sum(head_count), 0) AS heads,
         min(min_per_head) AS low_per_head, max(max_per_head) AS high_per_head,
         coalesce(sum(min_per_head * head_count), 0) AS mn,
         coalesce(sum(avg_per_head * head_count), 0) AS av,
         coalesce(sum(max_per_head * head_count), 0) AS mx
  FROM norm WHERE report_date IS NOT NULL
  GROUP BY date_trunc('week', report_date), weight_range
)
SELECT week, weight_range, heads, low_per_head, high_per_head,
       mn / heads AS av_min_per_head, av / heads AS av_per_head, mx / heads AS av_max_per_head
FROM sums WHERE heads <> 0
"""

FETCH_BACKLOG = f"""
WITH {CLEAN_LISTING_CTES}
SELECT run_id, yard_pos, saleyard, count(*) AS pending,
       min(report_date) AS oldest_date, max(report_date) AS newest_date
FROM pending GROUP BY run_id, yard_pos, saleyard
"""

YARD_PRICE_INDEX = f"""
WITH {DASHBOARD_CTES},
per_yard AS (
  SELECT saleyard, CAST(date_trunc('week', report_date) AS DATE) AS week, weight_range, {SUMS}
  FROM norm WHERE report_date IS NOT NULL
  GROUP BY saleyard, date_trunc('week', report_date), weight_range
  HAVING coalesce(sum(head_count), 0) <> 0
),
market AS (
  SELECT week, weight_range, CAST(sum(dl) / sum(h) AS DOUBLE) AS market_av_per_head
  FROM per_yard GROUP BY week, weight_range
)
SELECT y.saleyard, y.week, y.weight_range, y.h AS heads, CAST(y.dl / y.h AS DOUBLE) AS av_per_head,
       m.market_av_per_head,
       CASE WHEN m.market_av_per_head <> 0 THEN y.dl / y.h / m.market_av_per_head * 100 END AS index
FROM per_yard y JOIN market m USING (week, weight_range)
"""

SEASONAL_PROFILE = f"""
WITH {DASHBOARD_CTES},
sums AS (
  SELECT saleyard, weight_range, month(report_date) AS month, {SUMS},
         count(DISTINCT report_date) AS reports, count(DISTINCT year(report_date)) AS years
  FROM norm WHERE report_date IS NOT NULL
  GROUP BY saleyard, weight_range, month(report_date)
)
SELECT saleyard, weight_range, month, h AS heads, CAST(dl / h AS DOUBLE) AS av_per_head, reports, years
FROM sums WHERE h <> 0
"""

PREFIX_PREMIUM = f"""
WITH {DASHBOARD_CTES},
per_prefix AS (
  SELECT sale_prefix, CAST(date_trunc('week', report_date) AS DATE) AS week, weight_range, {SUMS}
  FROM norm WHERE report_date IS NOT NULL
  GROUP BY sale_prefix, date_trunc('week', report_date), weight_range
  HAVING coalesce(sum(head_count), 0) <> 0
),
market AS (
  SELECT week, weight_range, CAST(sum(dl) / sum(h) AS DOUBLE) AS market_av_per_head
  FROM per_prefix GROUP BY week, weight_range
)
SELECT p.sale_prefix, p.week, p.weight_range, p.h AS heads, CAST(p.dl / p.h AS DOUBLE) AS av_per_head,
       m.market_av_per_head, p.dl / p.h - m.market_av_per_head AS premium
FROM per_prefix p JOIN market m USING (week, weight_range)
"""

def sql_by_job() -> dict[str, str]:
    """Query name -> reference SQL, for every job whose result SQL can state."""
    return {
        "normalized_lines": NORMALIZED_LINES,
        "user_favourites": USER_FAVOURITES,
        "selection_lines": SELECTION_LINES,
        "market_summary": MARKET_SUMMARY,
        "summary_table_text": SUMMARY_TABLE_TEXT,
        "summary_all_ranges": SUMMARY_ALL_RANGES,
        "summary_per_user": SUMMARY_PER_USER,
        "yard_category_summary": YARD_CATEGORY_SUMMARY,
        "facet_options": FACET_OPTIONS,
        "reports_used": REPORTS_USED,
        "weekly_trend": WEEKLY_TREND,
        "weekly_trend_by_yard": WEEKLY_TREND_BY_YARD,
        "export_report": EXPORT_REPORT,
        "dashboard_refresh": DASHBOARD_REFRESH,
        "clean_listing": CLEAN_LISTING,
        "listing_yard_order": LISTING_YARD_ORDER,
        "plan_fetches": PLAN_FETCHES,
        "plan_fetches_carry_over": PLAN_FETCHES_CARRY_OVER,
        "latest_landed": LATEST_LANDED,
        "fetch_outcomes": FETCH_OUTCOMES,
        "record_downloads": RECORD_DOWNLOADS,
        "unloaded_downloads": UNLOADED_DOWNLOADS,
        "report_coverage": REPORT_COVERAGE,
        "duplicate_lines": DUPLICATE_LINES,
        "conflicting_lines": CONFLICTING_LINES,
        "category_sheet_labels": CATEGORY_SHEET_LABELS,
        "inbox_catalog": INBOX_CATALOG,
        "parse_reports": PARSE_REPORTS,
        "reject_reports": REJECT_REPORTS,
        "report_parse_profile": REPORT_PARSE_PROFILE,
        "report_delivery_lag": REPORT_DELIVERY_LAG,
        "redelivered_files": REDELIVERED_FILES,
        "ingest_reports": INGEST_REPORTS,
        "ingest_reports_stream": INGEST_REPORTS,
        "daily_update": DAILY_UPDATE,
        "replace_reports": REPLACE_REPORTS,
        "refresh_price_totals": REFRESH_PRICE_TOTALS,
        "line_history": LINE_HISTORY,
        "repair_ledger": REPAIR_LEDGER,
        "track_reports": TRACK_REPORTS,
        "line_audit": LINE_AUDIT,
        "head_change_trend": HEAD_CHANGE_TREND,
        "export_csv_store": EXPORT_CSV_STORE,
        "price_movement": PRICE_MOVEMENT,
        "late_reports": LATE_REPORTS,
        "missing_sale_dates": MISSING_SALE_DATES,
        "category_mix": CATEGORY_MIX,
        "price_spread": PRICE_SPREAD,
        "fetch_backlog": FETCH_BACKLOG,
        "yard_price_index": YARD_PRICE_INDEX,
        "seasonal_profile": SEASONAL_PROFILE,
        "prefix_premium": PREFIX_PREMIUM,
    }
