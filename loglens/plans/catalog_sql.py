"""Reference SQL (DuckDB dialect) for the catalog reports.

Each constant states, in plain SQL over the landed tables registered as views
under their own names (``access_log``, ``geo_lines``, ...), what the report of
the same name in :mod:`loglens.plans.catalog` returns.  They are written
independently of the Spark plans (window and join forms where the Spark
code uses arrays, an ASOF join for ranges) and serve as test oracles.
"""

from __future__ import annotations

TAB = "chr(9)"

# Raw access lines split the way the log writers split them, with the day
# of each file and the ten named fields; ``kept`` holds lines of 10+ fields.
RAW_ACCESS_CTE = f"""
raw AS (
    SELECT path, line_no, line,
           string_split(rtrim(line, {TAB}), {TAB}) AS f,
           CASE WHEN line = '' THEN 1
                WHEN rtrim(line, {TAB}) = '' THEN 0
                ELSE len(string_split(rtrim(line, {TAB}), {TAB})) END AS field_count,
           CAST(try_strptime(regexp_extract(path, 'access/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1), '%Y/%m/%d') AS DATE)
               AS log_date
    FROM access_log
),
kept AS (
    SELECT path, line_no, log_date,
           f[1] AS app_id, f[2] AS ip, f[3] AS mid, f[4] AS user_id, f[5] AS login_type,
           f[6] AS request, f[7] AS status, f[8] AS http_referer, f[9] AS user_agent, f[10] AS time
    FROM raw WHERE field_count >= 10
)"""

# Exact-IP location table: lines of exactly three fields, last (path, line_no) wins.
GEO_CTE = f"""
geo_fields AS (
    SELECT path, line_no, string_split(rtrim(line, {TAB}), {TAB}) AS f
    FROM geo_lines
    WHERE line <> '' AND rtrim(line, {TAB}) <> ''
),
geo AS (
    SELECT ip, province, city FROM (
        SELECT f[1] AS ip, f[2] AS province, f[3] AS city,
               row_number() OVER (PARTITION BY f[1] ORDER BY path DESC, line_no DESC) AS rn
        FROM geo_fields WHERE len(f) = 3
    ) WHERE rn = 1
)"""

# Platform and browser of each kept line's agent by the ordered rules.
AGENT_CTE = """
agent_platform AS (
    SELECT DISTINCT user_agent AS ua FROM kept
),
agent_rules AS (
    SELECT ua,
        contains(ua, 'MSIE') AND NOT (contains(ua, 'Chrome') OR contains(ua, 'Firefox')
            OR contains(ua, 'MSIE 10.0') OR contains(ua, 'MSIE 9.0') OR contains(ua, 'MSIE 8.0')
            OR contains(ua, 'MSIE 7.0') OR contains(ua, 'MSIE 6.0')) AS vetoed,
        CASE WHEN contains(ua, 'Windows NT 6.2') THEN '8'
             WHEN contains(ua, 'Windows NT 6.1') THEN '7'
             WHEN contains(ua, 'Windows NT 6.0') THEN 'Vista'
             WHEN contains(ua, 'Windows NT 5.2') THEN 'XP|x64 Edition'
             WHEN contains(ua, 'Windows NT 5.1') THEN 'XP'
             WHEN contains(ua, 'Windows NT 5.01') THEN '2000|SP1'
             WHEN contains(ua, 'Windows NT 5.0') THEN '2000'
             WHEN contains(ua, 'Windows NT 4.0') THEN 'NT 4.0'
             WHEN contains(ua, 'Windows 98; Win 9x 4.90') THEN 'ME'
             WHEN contains(ua, 'Windows 98') THEN '98'
             WHEN contains(ua, 'Windows 95') THEN '95'
             WHEN contains(ua, 'Windows CE') THEN 'CE' END AS win,
        NOT contains(ua, 'Windows') AND contains(ua, 'Mac OS X') AND contains(ua, 'iPod') AS ipod
    FROM agent_platform
),
agents AS (
    SELECT ua AS user_agent,
        CASE WHEN vetoed THEN NULL WHEN win IS NOT NULL THEN 'Windows' WHEN ipod THEN 'iPod' END AS platform_type,
        CASE WHEN vetoed THEN NULL ELSE split_part(win, '|', 1) END AS platform_series,
        CASE WHEN vetoed OR NOT contains(win, '|') THEN NULL ELSE split_part(win, '|', 2) END AS platform_version
    FROM agent_rules
),
agent_fields AS (
    SELECT user_agent, platform_type, nullif(platform_series, '') AS platform_series, platform_version,
        CASE WHEN platform_type IS NULL THEN NULL
             WHEN contains(user_agent, 'Chrome') THEN 'Chrome'
             WHEN contains(user_agent, 'Firefox') THEN 'Firefox'
             WHEN contains(user_agent, 'MSIE 10.0') OR contains(user_agent, 'MSIE 9.0')
               OR contains(user_agent, 'MSIE 8.0') OR contains(user_agent, 'MSIE 7.0')
               OR contains(user_agent, 'MSIE 6.0') THEN 'Internet Explorer' END AS browser_type,
        CASE WHEN platform_type IS NULL THEN NULL
             WHEN contains(user_agent, 'Chrome') THEN split_part(substr(user_agent,
                 CASE WHEN strpos(user_agent, 'Chrome/') > 0 THEN strpos(user_agent, 'Chrome/') + 7 ELSE 7 END), ' ', 1)
             WHEN contains(user_agent, 'Firefox') THEN split_part(substr(user_agent,
                 CASE WHEN strpos(user_agent, 'Firefox/') > 0 THEN strpos(user_agent, 'Firefox/') + 8 ELSE 8 END), ' ', 1)
             WHEN contains(user_agent, 'MSIE 10.0') THEN '10'
             WHEN contains(user_agent, 'MSIE 9.0') THEN '9'
             WHEN contains(user_agent, 'MSIE 8.0') THEN '8'
             WHEN contains(user_agent, 'MSIE 7.0') THEN '7'
             WHEN contains(user_agent, 'MSIE 6.0') THEN '6' END AS browser_version
    FROM agents
)"""

# Clean records: kept lines with place, parsed numbers, request target and browser.
CLEAN_CTE = f"""
{RAW_ACCESS_CTE},
{GEO_CTE},
{AGENT_CTE},
clean AS (
    SELECT k.path, k.line_no, k.log_date, k.app_id, g.province, g.city, k.mid, k.user_id,
        coalesce(CASE WHEN regexp_full_match(k.login_type, '[+-]?[0-9]+') THEN TRY_CAST(k.login_type AS INTEGER) END, 0)
            AS login_type,
        CASE WHEN len(string_split(rtrim(k.request, ' '), ' ')) = 3
             THEN string_split(rtrim(k.request, ' '), ' ')[2] ELSE ' ' END AS http_request,
        coalesce(CASE WHEN regexp_full_match(k.status, '[+-]?[0-9]+') THEN TRY_CAST(k.status AS INTEGER) END, -1)
            AS status,
        k.http_referer,
        a.browser_version, a.browser_type,
        coalesce(CASE WHEN regexp_full_match(k.time, '[+-]?[0-9]+') THEN TRY_CAST(k.time AS BIGINT) END, -1)
            AS timestamp_ms,
        k.ip, k.user_agent
    FROM kept k
    LEFT JOIN geo g ON k.ip = g.ip
    LEFT JOIN agent_fields a ON k.user_agent = a.user_agent
)"""

# Saved clean lines of 12+ fields, typed; the day from the folder.
CLEAN_LOG_CTE = f"""
clean_log_fields AS (
    SELECT path, line_no, string_split(rtrim(line, {TAB}), {TAB}) AS f,
        CASE WHEN line = '' THEN 1 WHEN rtrim(line, {TAB}) = '' THEN 0
             ELSE len(string_split(rtrim(line, {TAB}), {TAB})) END AS n,
        CAST(try_strptime(regexp_extract(path, 'access/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1), '%Y/%m/%d') AS DATE)
            AS log_date
    FROM clean_log
),
saved_clean AS (
    SELECT path, line_no, log_date, f[1] AS app_id, nullif(f[2], 'null') AS province, nullif(f[3], 'null') AS city,
        f[4] AS mid, f[5] AS user_id,
        CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS login_type,
        f[7] AS http_request,
        CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS status,
        f[9] AS http_referer, nullif(f[10], 'null') AS browser_version, nullif(f[11], 'null') AS browser_type,
        CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END AS timestamp_ms
    FROM clean_log_fields WHERE n >= 12
)"""

# Saved referer count lines of 2+ fields, count trimmed and strictly parsed.
REFERER_COUNT_CTE = f"""
rc_fields AS (
    SELECT path, line_no, string_split(rtrim(line, {TAB}), {TAB}) AS f,
        CASE WHEN line = '' THEN 1 WHEN rtrim(line, {TAB}) = '' THEN 0
             ELSE len(string_split(rtrim(line, {TAB}), {TAB})) END AS n
    FROM referer_count_lines
),
rc AS (
    SELECT path, line_no, f[1] AS http_referer,
        CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS hits
    FROM rc_fields WHERE n >= 2
)"""

# Saved visitor day-set lines of 3+ fields: one row per line and valid date.
VISITOR_DAY_CTE = f"""
vd_fields AS (
    SELECT path, line_no, string_split(rtrim(line, {TAB}), {TAB}) AS f,
        CASE WHEN line = '' THEN 1 WHEN rtrim(line, {TAB}) = '' THEN 0
             ELSE len(string_split(rtrim(line, {TAB}), {TAB})) END AS n
    FROM visitor_day_lines
),
vd_lines AS (
    SELECT path, line_no, f[1] AS mid, f[2] AS user_id, f[3] AS days_text FROM vd_fields WHERE n >= 3
),
vd_dates AS (
    SELECT DISTINCT path, line_no, mid, user_id, d FROM (
        SELECT path, line_no, mid, user_id,
            CAST(try_strptime(trim(unnest(string_split(regexp_replace(days_text, '[\\[\\]]', '', 'g'), ','))), '%Y-%m-%d')
                AS DATE) AS d
        FROM vd_lines
    ) WHERE d IS NOT NULL
)"""

# Distinct (visitor, day) pairs of kept raw lines.
VISITOR_DAY_PAIRS = """
vday AS (SELECT DISTINCT mid, user_id, log_date FROM kept)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


READ_RAW_ACCESS_SQL = (
    _with(RAW_ACCESS_CTE)
    + """
SELECT path, line_no, CAST(field_count AS INTEGER) AS field_count,
       f[1] AS app_id, f[2] AS ip, f[3] AS mid, f[4] AS user_id, f[5] AS login_type, f[6] AS request,
       f[7] AS status, f[8] AS http_referer, f[9] AS user_agent, f[10] AS time
FROM raw"""
)

CLEAN_ACCESS_LOGS_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT path, line_no, log_date, app_id, province, city, mid, user_id, login_type, http_request, status,
       http_referer, browser_version, browser_type, timestamp_ms
FROM clean"""
)

WRITE_CLEAN_ACCESS_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT log_date,
       concat_ws(chr(9), app_id, coalesce(province, 'null'), coalesce(city, 'null'), mid, user_id,
                 CAST(login_type AS VARCHAR), http_request, CAST(status AS VARCHAR), http_referer,
                 coalesce(browser_version, 'null'), coalesce(browser_type, 'null'), CAST(timestamp_ms AS VARCHAR)) AS line
FROM clean"""
)

LAND_DAILY_PARTITIONS_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT path, line_no,
       CASE WHEN timestamp_ms <> -1 THEN CAST(make_timestamp(timestamp_ms * 1000) + INTERVAL 8 HOUR AS DATE) END
           AS log_date,
       app_id, province, city, mid, user_id, login_type, http_request, status,
       http_referer, browser_version, browser_type, timestamp_ms
FROM clean"""
)

READ_CLEAN_ACCESS_SQL = _with(CLEAN_LOG_CTE) + "SELECT * FROM saved_clean"

READ_GEO_TABLE_SQL = _with(GEO_CTE) + "SELECT ip, province, city FROM geo"

READ_REFERER_COUNTS_SQL = _with(REFERER_COUNT_CTE) + "SELECT path, line_no, http_referer, hits FROM rc"

READ_VISITOR_DAYS_SQL = (
    _with(VISITOR_DAY_CTE)
    + """
SELECT l.path, l.line_no, l.mid, l.user_id,
       coalesce(list_sort(list(d.d) FILTER (WHERE d.d IS NOT NULL)), []) AS active_dates
FROM vd_lines l LEFT JOIN vd_dates d ON l.path = d.path AND l.line_no = d.line_no
GROUP BY l.path, l.line_no, l.mid, l.user_id"""
)

REFERER_HITS_SQL = _with(RAW_ACCESS_CTE) + "SELECT http_referer, count(*) AS hits FROM kept GROUP BY http_referer"

REFERER_COUNT_STAGE_SQL = (
    _with(CLEAN_LOG_CTE) + "SELECT http_referer, count(*) AS hits FROM saved_clean GROUP BY http_referer"
)

TOP_REFERER_JOB_SQL = (
    _with(CLEAN_LOG_CTE)
    + """
SELECT http_referer, count(*) AS hits FROM saved_clean GROUP BY http_referer
ORDER BY hits DESC, http_referer LIMIT 10"""
)

TOP_REFERER_JOB_LEGACY_SQL = (
    _with(CLEAN_LOG_CTE)
    + """
, counts AS (SELECT http_referer, count(*) AS hits FROM saved_clean GROUP BY http_referer)
SELECT min(http_referer) AS http_referer, hits FROM counts GROUP BY hits
ORDER BY CAST(hits AS VARCHAR) DESC LIMIT 10"""
)

REFERER_TOP_STAGE_SQL = (
    _with(REFERER_COUNT_CTE)
    + """
SELECT http_referer, hits FROM rc WHERE hits IS NOT NULL
ORDER BY hits DESC, http_referer, path, line_no LIMIT 10"""
)

MERGE_REFERER_COUNTS_SQL = (
    _with(REFERER_COUNT_CTE)
    + """
SELECT http_referer, CAST(sum(hits) AS BIGINT) AS hits, count(DISTINCT path) AS files,
       min(CAST(try_strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)) AS first_day,
       max(CAST(try_strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)) AS last_day
FROM rc WHERE hits IS NOT NULL GROUP BY http_referer"""
)

RETENTION_COUNTS_STAGE_SQL = (
    _with(VISITOR_DAY_CTE)
    + """
, per_line AS (
    SELECT path, line_no, count(*) AS n, min(d) AS d1, max(d) AS d2 FROM vd_dates GROUP BY path, line_no
)
SELECT strftime(d, '%Y-%m-%d') AS period, count(*) AS visitors FROM vd_dates GROUP BY d
UNION ALL
SELECT strftime(d1, '%Y-%m-%d') || '_' || strftime(d2, '%Y-%m-%d') AS period, count(*) AS visitors
FROM per_line WHERE n = 2 GROUP BY d1, d2"""
)

MERGE_VISITOR_DAY_SETS_SQL = (
    _with(VISITOR_DAY_CTE)
    + """
SELECT mid, user_id, list_sort(list(DISTINCT d)) AS active_dates, count(DISTINCT (path, line_no)) AS source_lines
FROM vd_dates GROUP BY mid, user_id"""
)

VISITOR_DAYS_STAGE_SQL = (
    _with(CLEAN_LOG_CTE)
    + """
SELECT mid, user_id, list_sort(list(DISTINCT log_date)) AS active_dates FROM saved_clean GROUP BY mid, user_id"""
)

RETENTION_JOB_SQL = (
    _with(CLEAN_LOG_CTE)
    + """
, vd AS (SELECT DISTINCT mid, user_id, log_date FROM saved_clean),
per_visitor AS (SELECT mid, user_id, count(*) AS n, min(log_date) AS d1, max(log_date) AS d2 FROM vd GROUP BY mid, user_id)
SELECT strftime(log_date, '%Y-%m-%d') AS period, count(*) AS visitors FROM vd GROUP BY log_date
UNION ALL
SELECT strftime(d1, '%Y-%m-%d') || '_' || strftime(d2, '%Y-%m-%d'), count(*) FROM per_visitor WHERE n = 2 GROUP BY d1, d2"""
)

DAILY_ACTIVE_VISITORS_SQL = (
    _with(RAW_ACCESS_CTE) + "SELECT log_date, count(DISTINCT (mid, user_id)) AS visitors FROM kept GROUP BY log_date"
)

NEXT_DAY_RETENTION_SQL = (
    _with(RAW_ACCESS_CTE, VISITOR_DAY_PAIRS)
    + """
SELECT a.log_date, count(*) AS visitors, count(b.mid) AS retained,
       CAST(count(b.mid) AS DOUBLE) / count(*) AS retention_rate
FROM vday a LEFT JOIN vday b
  ON a.mid = b.mid AND a.user_id = b.user_id AND b.log_date = a.log_date + INTERVAL 1 DAY
GROUP BY a.log_date"""
)

N_DAY_RETENTION_SQL = (
    _with(RAW_ACCESS_CTE, VISITOR_DAY_PAIRS)
    + """
SELECT a.log_date, count(*) AS visitors, count(b.mid) AS retained,
       CAST(count(b.mid) AS DOUBLE) / count(*) AS retention_rate
FROM vday a LEFT JOIN vday b
  ON a.mid = b.mid AND a.user_id = b.user_id AND b.log_date = a.log_date + INTERVAL 7 DAY
WHERE a.log_date + INTERVAL 7 DAY <= (SELECT max(log_date) FROM kept)
GROUP BY a.log_date"""
)

TWO_DAY_RETENTION_SQL = (
    _with(RAW_ACCESS_CTE, VISITOR_DAY_PAIRS)
    + """
, days AS (SELECT DISTINCT log_date FROM kept WHERE log_date IS NOT NULL ORDER BY log_date LIMIT 2),
d AS (SELECT min(log_date) AS day1, max(log_date) AS day2 FROM days)
SELECT d.day1, d.day2,
       (SELECT count(*) FROM vday WHERE log_date = d.day1) AS visitors_day1,
       (SELECT count(*) FROM vday WHERE log_date = d.day2) AS visitors_day2,
       (SELECT count(*) FROM vday a JOIN vday b ON a.mid = b.mid AND a.user_id = b.user_id
         WHERE a.log_date = d.day1 AND b.log_date = d.day2) AS both,
       coalesce(CAST((SELECT count(*) FROM vday a JOIN vday b ON a.mid = b.mid AND a.user_id = b.user_id
         WHERE a.log_date = d.day1 AND b.log_date = d.day2) AS DOUBLE)
         / nullif((SELECT count(*) FROM vday WHERE log_date = d.day1), 0), 0.0) AS retention_rate
FROM d"""
)

NEW_VS_RETURNING_BY_DAY_SQL = (
    _with(RAW_ACCESS_CTE, VISITOR_DAY_PAIRS)
    + """
, firsts AS (SELECT mid, user_id, min(log_date) AS first_date FROM vday GROUP BY mid, user_id)
SELECT v.log_date, count(*) AS visitors,
       count(*) FILTER (WHERE v.log_date = f.first_date) AS new_visitors,
       count(*) FILTER (WHERE v.log_date > f.first_date) AS returning_visitors
FROM vday v JOIN firsts f USING (mid, user_id) GROUP BY v.log_date"""
)

VISITOR_ACTIVITY_HISTOGRAM_SQL = (
    _with(RAW_ACCESS_CTE, VISITOR_DAY_PAIRS)
    + """
SELECT CAST(n AS INTEGER) AS active_days, count(*) AS visitors
FROM (SELECT mid, user_id, count(*) AS n FROM vday GROUP BY mid, user_id) GROUP BY n"""
)

ROLLING_7DAY_ACTIVE_VISITORS_SQL = (
    _with(RAW_ACCESS_CTE, VISITOR_DAY_PAIRS)
    + """
, days AS (SELECT DISTINCT log_date FROM vday)
SELECT d.log_date,
       (SELECT count(*) FROM vday v WHERE v.log_date = d.log_date) AS daily_visitors,
       (SELECT count(DISTINCT (v.mid, v.user_id)) FROM vday v
         WHERE v.log_date BETWEEN d.log_date - INTERVAL 6 DAY AND d.log_date) AS visitors_7d
FROM days d"""
)

RETENTION_COHORT_MATRIX_SQL = (
    _with(RAW_ACCESS_CTE, VISITOR_DAY_PAIRS)
    + """
, firsts AS (SELECT mid, user_id, min(log_date) AS cohort_date FROM vday GROUP BY mid, user_id),
cells AS (
    SELECT f.cohort_date, CAST(date_diff('day', f.cohort_date, v.log_date) AS INTEGER) AS day_offset, count(*) AS active_visitors
    FROM vday v JOIN firsts f USING (mid, user_id) GROUP BY 1, 2
),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date)
SELECT c.cohort_date, c.day_offset, c.active_visitors, s.cohort_size,
       CAST(c.active_visitors AS DOUBLE) / s.cohort_size AS active_rate
FROM cells c JOIN sizes s USING (cohort_date)"""
)

LAPSED_VISITORS_SQL = (
    _with(RAW_ACCESS_CTE)
    + """
SELECT mid, user_id, min(log_date) AS first_date, max(log_date) AS last_date,
       CAST(count(DISTINCT log_date) AS INTEGER) AS active_days, count(*) AS hits
FROM kept GROUP BY mid, user_id
HAVING max(log_date) <= (SELECT max(log_date) FROM kept) - INTERVAL 7 DAY"""
)

ACCOUNT_NEXT_DAY_RETENTION_SQL = (
    _with(RAW_ACCESS_CTE)
    + """
, aday AS (SELECT DISTINCT user_id, log_date FROM kept WHERE user_id <> '0')
SELECT a.log_date, count(*) AS accounts, count(b.user_id) AS retained,
       CAST(count(b.user_id) AS DOUBLE) / count(*) AS retention_rate
FROM aday a LEFT JOIN aday b ON a.user_id = b.user_id AND b.log_date = a.log_date + INTERVAL 1 DAY
GROUP BY a.log_date"""
)

NEXT_DAY_RETENTION_BY_APP_SQL = (
    _with(RAW_ACCESS_CTE, VISITOR_DAY_PAIRS)
    + """
, vapp AS (SELECT DISTINCT mid, user_id, log_date, app_id FROM kept)
SELECT a.log_date, a.app_id, count(*) AS visitors, count(b.mid) AS retained,
       CAST(count(b.mid) AS DOUBLE) / count(*) AS retention_rate
FROM vapp a LEFT JOIN vday b
  ON a.mid = b.mid AND a.user_id = b.user_id AND b.log_date = a.log_date + INTERVAL 1 DAY
GROUP BY a.log_date, a.app_id"""
)

AGENT_PLATFORMS_SQL = (
    _with(RAW_ACCESS_CTE, AGENT_CTE)
    + "SELECT user_agent, platform_type, platform_series, platform_version FROM agent_fields"
)

USER_AGENT_FIELDS_SQL = (
    _with(RAW_ACCESS_CTE, AGENT_CTE)
    + """
SELECT user_agent, platform_type, platform_series, platform_version, browser_type, browser_version FROM agent_fields"""
)

UNRECOGNISED_AGENTS_SQL = (
    _with(RAW_ACCESS_CTE, AGENT_CTE)
    + """
SELECT k.user_agent, count(*) AS hits, count(DISTINCT (k.mid, k.user_id)) AS visitors
FROM kept k JOIN agent_fields a ON k.user_agent = a.user_agent
WHERE a.platform_type IS NULL GROUP BY k.user_agent"""
)

TOP_REFERERS_BY_DAY_SQL = (
    _with(RAW_ACCESS_CTE)
    + """
SELECT log_date, CAST(rank AS INTEGER) AS rank, http_referer, hits FROM (
    SELECT log_date, http_referer, count(*) AS hits,
           row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, http_referer) AS rank
    FROM kept GROUP BY log_date, http_referer
) WHERE rank <= 10"""
)

TOP_REQUEST_TARGETS_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT http_request, count(*) AS hits FROM clean WHERE http_request <> ' '
GROUP BY http_request ORDER BY hits DESC, http_request LIMIT 10"""
)

DAILY_TRAFFIC_SUMMARY_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT log_date, app_id, count(*) AS hits, count(DISTINCT (mid, user_id)) AS visitors, count(DISTINCT mid) AS devices,
       count(DISTINCT user_id) FILTER (WHERE user_id <> '0') AS accounts,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS error_hits
FROM clean GROUP BY log_date, app_id"""
)

STATUS_COUNTS_BY_DAY_SQL = (
    _with(CLEAN_CTE) + "SELECT log_date, status, count(*) AS hits FROM clean GROUP BY log_date, status"
)

REFERER_TARGET_TRANSITIONS_SQL = (
    _with(CLEAN_CTE)
    + "SELECT http_referer, http_request, count(*) AS hits FROM clean GROUP BY http_referer, http_request"
)

BROWSER_SHARE_BY_DAY_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT log_date, browser_type, browser_version, count(*) AS hits, count(DISTINCT (mid, user_id)) AS visitors,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY log_date) AS hit_share
FROM clean GROUP BY log_date, browser_type, browser_version"""
)

PLATFORM_SHARE_BY_DAY_SQL = (
    _with(RAW_ACCESS_CTE, AGENT_CTE)
    + """
SELECT k.log_date, a.platform_type, a.platform_series, count(*) AS hits, count(DISTINCT (k.mid, k.user_id)) AS visitors
FROM kept k JOIN agent_fields a ON k.user_agent = a.user_agent
GROUP BY k.log_date, a.platform_type, a.platform_series"""
)

PROVINCE_CITY_TRAFFIC_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT province, city, count(*) AS hits, count(DISTINCT (mid, user_id)) AS visitors, count(DISTINCT mid) AS devices
FROM clean GROUP BY province, city"""
)

HOURLY_TRAFFIC_PROFILE_SQL = (
    _with(CLEAN_CTE)
    + """
, timed AS (
    SELECT app_id, make_timestamp(timestamp_ms * 1000) + INTERVAL 8 HOUR AS local_ts FROM clean WHERE timestamp_ms >= 0
)
SELECT app_id, CAST(hour(local_ts) AS INTEGER) AS hour, count(*) AS hits, count(DISTINCT CAST(local_ts AS DATE)) AS days,
       CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(local_ts AS DATE)) AS avg_hits_per_day
FROM timed GROUP BY 1, 2"""
)

ERROR_RATE_BY_TARGET_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT http_request, count(*) AS hits,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status = -1) AS unknown_status,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS DOUBLE) / count(*) AS error_rate
FROM clean WHERE http_request <> ' ' GROUP BY http_request"""
)

ACCOUNT_DEVICES_SQL = (
    _with(RAW_ACCESS_CTE)
    + """
SELECT user_id, count(DISTINCT mid) AS devices, count(DISTINCT ip) AS addresses, count(*) AS hits,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM kept WHERE user_id <> '0' GROUP BY user_id"""
)

SHARED_ADDRESS_DEVICES_SQL = (
    _with(RAW_ACCESS_CTE)
    + """
SELECT split_part(ip, ' ', 1) AS ip, count(DISTINCT mid) AS devices,
       count(DISTINCT user_id) FILTER (WHERE user_id <> '0') AS accounts, count(*) AS hits
FROM kept GROUP BY split_part(ip, ' ', 1) HAVING count(DISTINCT mid) >= 2"""
)

FIELD_QUALITY_REPORT_SQL = (
    _with(RAW_ACCESS_CTE, GEO_CTE)
    + """
, flagged AS (
    SELECT r.log_date, r.field_count >= 10 AS kept, r.f, g.ip IS NOT NULL AS known
    FROM raw r LEFT JOIN geo g ON r.f[2] = g.ip
),
per_day AS (
    SELECT log_date, count(*) AS lines,
        count(*) FILTER (WHERE NOT kept) AS short_lines,
        count(*) FILTER (WHERE kept) AS kept_lines,
        count(*) FILTER (WHERE kept AND NOT coalesce(regexp_full_match(f[5], '[+-]?[0-9]+')
                         AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false)) AS bad_login_type,
        count(*) FILTER (WHERE kept AND NOT coalesce(regexp_full_match(f[7], '[+-]?[0-9]+')
                         AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL, false)) AS bad_status,
        count(*) FILTER (WHERE kept AND NOT coalesce(regexp_full_match(f[10], '[+-]?[0-9]+')
                         AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL, false)) AS bad_time,
        count(*) FILTER (WHERE kept AND contains(f[2], ' ')) AS ip_with_port,
        count(*) FILTER (WHERE kept AND len(string_split(rtrim(f[6], ' '), ' ')) <> 3) AS no_request,
        count(*) FILTER (WHERE kept AND NOT known) AS no_geo
    FROM flagged GROUP BY log_date
),
repeats AS (
    SELECT CAST(try_strptime(regexp_extract(path, 'access/([0-9]{4}/[0-9]{2}/[0-9]{2})', 1), '%Y/%m/%d') AS DATE)
               AS log_date, sum(c - 1) AS repeated_rows
    FROM (SELECT path, line_no, count(*) AS c FROM access_log GROUP BY path, line_no) GROUP BY 1
)
SELECT p.*, CAST(coalesce(r.repeated_rows, 0) AS BIGINT) AS repeated_rows
FROM per_day p LEFT JOIN repeats r ON p.log_date IS NOT DISTINCT FROM r.log_date"""
)

LATE_LINES_REPORT_SQL = (
    _with(CLEAN_CTE)
    + """
SELECT log_date, CAST(date_diff('day', CAST(make_timestamp(timestamp_ms * 1000) + INTERVAL 8 HOUR AS DATE), log_date)
       AS INTEGER) AS lag_days, count(*) AS lines
FROM clean WHERE timestamp_ms >= 0 GROUP BY 1, 2 HAVING lag_days <> 0"""
)

DUPLICATE_SENDS_REPORT_SQL = """
WITH pos AS (SELECT DISTINCT path, line_no, line FROM access_log)
SELECT b.path, b.line_no, b.line FROM pos b JOIN pos a ON a.path = b.path AND a.line_no = b.line_no - 1
WHERE b.line <> '' AND a.line = b.line"""

DEDUPE_ACCESS_LINES_SQL = """
SELECT path, line_no, min(line) AS line, count(*) AS copies FROM access_log GROUP BY path, line_no"""

QUARANTINE_BAD_LINES_SQL = (
    _with(RAW_ACCESS_CTE)
    + """
SELECT path, line_no, log_date, line, CAST(field_count AS INTEGER) AS field_count,
       CASE WHEN line = '' THEN 'empty' ELSE 'short' END AS reason
FROM raw WHERE field_count < 10"""
)

# IPv4 text to number (NULL unless four groups of 1-3 digits, each <= 255).
IP_NUMBER_CTE = """
addr AS (
    SELECT ip,
        CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
              AND list_max(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255
             THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_number
    FROM (SELECT DISTINCT ip FROM kept)
),
located AS (
    SELECT a.ip, a.ip_number, r.end_ip, string_split(r.location, chr(9)) AS location
    FROM addr a ASOF LEFT JOIN ip_ranges r ON a.ip_number <= r.end_ip
)"""

GEO_RANGE_LOOKUP_SQL = (
    _with(RAW_ACCESS_CTE, IP_NUMBER_CTE)
    + """
SELECT ip, ip_number, CASE WHEN ip_number IS NOT NULL THEN end_ip END AS end_ip,
       CASE WHEN ip_number IS NOT NULL THEN location END AS location
FROM located"""
)

GEO_COVERAGE_BY_DAY_SQL = (
    _with(RAW_ACCESS_CTE, GEO_CTE, IP_NUMBER_CTE)
    + """
, flags AS (
    SELECT k.log_date, g.ip IS NOT NULL AS e, (l.ip_number IS NOT NULL AND l.end_ip IS NOT NULL) AS r
    FROM kept k LEFT JOIN geo g ON k.ip = g.ip LEFT JOIN located l ON k.ip = l.ip
)
SELECT log_date, count(*) AS kept_lines, count(*) FILTER (WHERE e) AS exact_matched,
       count(*) FILTER (WHERE r) AS range_matched, count(*) FILTER (WHERE e AND r) AS both_matched,
       count(*) FILTER (WHERE NOT e AND NOT r) AS none_matched
FROM flags GROUP BY log_date"""
)

CLEAN_ACCESS_LOGS_BY_RANGE_SQL = (
    _with(CLEAN_CTE, IP_NUMBER_CTE)
    + """
SELECT c.path, c.line_no, c.log_date, c.app_id,
       CASE WHEN l.ip_number IS NOT NULL THEN nullif(l.location[2], '') END AS province,
       CASE WHEN l.ip_number IS NOT NULL THEN nullif(l.location[3], '') END AS city,
       c.mid, c.user_id, c.login_type, c.http_request, c.status, c.http_referer, c.browser_version, c.browser_type,
       c.timestamp_ms
FROM clean c LEFT JOIN located l ON c.ip = l.ip"""
)

# Report name -> reference SQL.
REFERENCE_SQL = {
    "read_raw_access": READ_RAW_ACCESS_SQL,
    "clean_access_logs": CLEAN_ACCESS_LOGS_SQL,
    "write_clean_access": WRITE_CLEAN_ACCESS_SQL,
    "land_daily_partitions": LAND_DAILY_PARTITIONS_SQL,
    "read_clean_access": READ_CLEAN_ACCESS_SQL,
    "read_geo_table": READ_GEO_TABLE_SQL,
    "read_referer_counts": READ_REFERER_COUNTS_SQL,
    "read_visitor_days": READ_VISITOR_DAYS_SQL,
    "referer_hits": REFERER_HITS_SQL,
    "referer_count_stage": REFERER_COUNT_STAGE_SQL,
    "top_referer_job": TOP_REFERER_JOB_SQL,
    "top_referer_job_legacy": TOP_REFERER_JOB_LEGACY_SQL,
    "referer_top_stage": REFERER_TOP_STAGE_SQL,
    "merge_referer_counts": MERGE_REFERER_COUNTS_SQL,
    "retention_counts_stage": RETENTION_COUNTS_STAGE_SQL,
    "merge_visitor_day_sets": MERGE_VISITOR_DAY_SETS_SQL,
    "visitor_days_stage": VISITOR_DAYS_STAGE_SQL,
    "retention_job": RETENTION_JOB_SQL,
    "daily_active_visitors": DAILY_ACTIVE_VISITORS_SQL,
    "next_day_retention": NEXT_DAY_RETENTION_SQL,
    "n_day_retention": N_DAY_RETENTION_SQL,
    "two_day_retention": TWO_DAY_RETENTION_SQL,
    "new_vs_returning_by_day": NEW_VS_RETURNING_BY_DAY_SQL,
    "visitor_activity_histogram": VISITOR_ACTIVITY_HISTOGRAM_SQL,
    "rolling_7day_active_visitors": ROLLING_7DAY_ACTIVE_VISITORS_SQL,
    "retention_cohort_matrix": RETENTION_COHORT_MATRIX_SQL,
    "lapsed_visitors": LAPSED_VISITORS_SQL,
    "account_next_day_retention": ACCOUNT_NEXT_DAY_RETENTION_SQL,
    "next_day_retention_by_app": NEXT_DAY_RETENTION_BY_APP_SQL,
    "agent_platforms": AGENT_PLATFORMS_SQL,
    "user_agent_fields": USER_AGENT_FIELDS_SQL,
    "unrecognised_agents": UNRECOGNISED_AGENTS_SQL,
    "top_referers_by_day": TOP_REFERERS_BY_DAY_SQL,
    "top_request_targets": TOP_REQUEST_TARGETS_SQL,
    "daily_traffic_summary": DAILY_TRAFFIC_SUMMARY_SQL,
    "status_counts_by_day": STATUS_COUNTS_BY_DAY_SQL,
    "referer_target_transitions": REFERER_TARGET_TRANSITIONS_SQL,
    "browser_share_by_day": BROWSER_SHARE_BY_DAY_SQL,
    "platform_share_by_day": PLATFORM_SHARE_BY_DAY_SQL,
    "province_city_traffic": PROVINCE_CITY_TRAFFIC_SQL,
    "hourly_traffic_profile": HOURLY_TRAFFIC_PROFILE_SQL,
    "error_rate_by_target": ERROR_RATE_BY_TARGET_SQL,
    "account_devices": ACCOUNT_DEVICES_SQL,
    "shared_address_devices": SHARED_ADDRESS_DEVICES_SQL,
    "field_quality_report": FIELD_QUALITY_REPORT_SQL,
    "late_lines_report": LATE_LINES_REPORT_SQL,
    "duplicate_sends_report": DUPLICATE_SENDS_REPORT_SQL,
    "dedupe_access_lines": DEDUPE_ACCESS_LINES_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "geo_range_lookup": GEO_RANGE_LOOKUP_SQL,
    "geo_coverage_by_day": GEO_COVERAGE_BY_DAY_SQL,
    "clean_access_logs_by_range": CLEAN_ACCESS_LOGS_BY_RANGE_SQL,
}

# User action lines of 7+ fields with kind, day and decoded parameters.
ACTION_CTE = f"""
act_fields AS (
    SELECT path, line_no, string_split(rtrim(line, {TAB}), {TAB}) AS f,
        CASE WHEN line = '' THEN 1 WHEN rtrim(line, {TAB}) = '' THEN 0
             ELSE len(string_split(rtrim(line, {TAB}), {TAB})) END AS n
    FROM action_log
),
act AS (
    SELECT path, line_no,
        nullif(regexp_extract(path, '/ugc/(head|tail)/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '') AS kind,
        CAST(try_strptime(regexp_extract(path, '/ugc/(head|tail)/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 2), '%Y/%m/%d')
             AS DATE) AS log_date,
        f[1] AS app_id, f[2] AS ip, f[3] AS mid, f[4] AS seid, f[5] AS user_id,
        CASE WHEN trim(f[6]) LIKE '{{%}}' AND json_valid(trim(f[6])) AND json_type(trim(f[6])) = 'OBJECT'
             THEN TRY_CAST(CAST(trim(f[6]) AS JSON) AS MAP(VARCHAR, VARCHAR)) END AS param,
        CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS time_ms
    FROM act_fields WHERE n >= 7
),
act_typed AS (
    SELECT *, param['ugctype'] AS ugctype FROM act
)"""

READ_ACTION_LOG_SQL = (
    _with(ACTION_CTE)
    + """
SELECT path, line_no, kind, log_date, app_id, ip, mid, seid, user_id, param, ugctype, time_ms FROM act_typed"""
)

ACTION_TOTALS_BY_DAY_SQL = (
    _with(ACTION_CTE)
    + """
, heads AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seid ORDER BY path, line_no) AS rn
        FROM act_typed WHERE kind = 'head' AND ugctype IS NOT NULL
    ) WHERE rn = 1
)
SELECT log_date, ugctype, count(*) AS actions, count(DISTINCT user_id) FILTER (WHERE user_id <> '0') AS users,
    CAST(coalesce(sum(CASE WHEN regexp_full_match(param['coin'], '[+-]?[0-9]+') THEN TRY_CAST(param['coin'] AS BIGINT) END), 0)
         AS BIGINT) AS coin_total,
    CAST(coalesce(sum(CASE WHEN regexp_full_match(param['rmb'], '[+-]?[0-9]+') THEN TRY_CAST(param['rmb'] AS BIGINT) END), 0)
         AS BIGINT) AS rmb_total
FROM heads GROUP BY log_date, ugctype"""
)

ACTION_MATCH_CTE = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY seid, kind ORDER BY path, line_no) AS rn
    FROM act_typed WHERE kind IN ('head', 'tail')
),
matched AS (
    SELECT s.seid,
        coalesce(CASE WHEN h.seid IS NOT NULL THEN h.ugctype END, CASE WHEN h.seid IS NULL THEN t.ugctype END) AS ugctype,
        (SELECT min(time_ms) FROM act_typed x WHERE x.seid = s.seid AND x.kind = 'head') AS head_time,
        (SELECT min(time_ms) FROM act_typed x WHERE x.seid = s.seid AND x.kind = 'tail') AS tail_time,
        CASE WHEN h.seid IS NOT NULL AND t.seid IS NOT NULL THEN 'complete'
             WHEN h.seid IS NOT NULL THEN 'no_tail' ELSE 'no_head' END AS state,
        t.param['result'] AS result,
        h.log_date AS head_day
    FROM (SELECT DISTINCT seid FROM act_typed WHERE kind IN ('head', 'tail')) s
    LEFT JOIN ranked h ON h.seid = s.seid AND h.kind = 'head' AND h.rn = 1
    LEFT JOIN ranked t ON t.seid = s.seid AND t.kind = 'tail' AND t.rn = 1
)"""

MATCH_ACTION_HEAD_TAIL_SQL = (
    _with(ACTION_CTE, ACTION_MATCH_CTE)
    + """
SELECT seid, ugctype, head_time, tail_time, tail_time - head_time AS duration_ms, state, result FROM matched"""
)

ACTION_COMPLETION_BY_TYPE_SQL = (
    _with(ACTION_CTE, ACTION_MATCH_CTE)
    + """
SELECT head_day AS log_date, ugctype, count(*) AS started,
    count(*) FILTER (WHERE result = 'ok') AS succeeded,
    count(*) FILTER (WHERE result = 'fail') AS failed,
    count(*) FILTER (WHERE state = 'no_tail') AS unfinished,
    count(*) FILTER (WHERE NOT (coalesce(result, '') IN ('ok', 'fail')) AND state <> 'no_tail') AS other,
    CAST(count(*) FILTER (WHERE result = 'ok') AS DOUBLE) / count(*) AS completion_rate
FROM matched WHERE state <> 'no_head' GROUP BY head_day, ugctype"""
)

UPSERT_VISITOR_DAYS_SQL = (
    _with(CLEAN_LOG_CTE, VISITOR_DAY_CTE)
    + """
, stored AS (SELECT DISTINCT mid, user_id, d FROM vd_dates),
fresh AS (SELECT DISTINCT mid, user_id, log_date AS d FROM saved_clean),
keys AS (SELECT DISTINCT mid, user_id FROM stored)
SELECT u.mid, u.user_id, list_sort(list(DISTINCT u.d)) AS active_dates,
       bool_and(k.mid IS NULL) AS is_new
FROM (SELECT * FROM stored UNION ALL SELECT * FROM fresh) u
LEFT JOIN keys k ON u.mid = k.mid AND u.user_id = k.user_id
GROUP BY u.mid, u.user_id"""
)

MERGE_GEO_UPDATES_SQL = f"""
WITH g AS (
    SELECT path, line_no, string_split(rtrim(line, {TAB}), {TAB}) AS f FROM geo_lines
    WHERE line <> '' AND rtrim(line, {TAB}) <> ''
),
ev AS (
    SELECT f[1] AS ip, f[2] AS province, f[3] AS city, path, line_no,
        CASE WHEN contains(path, '/geo/base/') THEN 0 ELSE 1 END AS stage,
        CASE WHEN contains(path, '/geo/updates/') THEN
            CAST(try_strptime(regexp_extract(path, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE) END AS file_date
    FROM g WHERE len(f) = 3 AND (contains(path, '/geo/base/') OR contains(path, '/geo/updates/'))
),
base AS (
    SELECT ip, province, city, 0 AS stage, CAST(NULL AS DATE) AS file_date, '' AS path, CAST(0 AS BIGINT) AS line_no
    FROM (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY path DESC, line_no DESC) AS rn FROM ev WHERE stage = 0)
    WHERE rn = 1
),
seq AS (
    SELECT *, lag(province) OVER w AS p_prov, lag(city) OVER w AS p_city,
              row_number() OVER w AS pos, count(*) OVER (PARTITION BY ip) AS total
    FROM (SELECT ip, province, city, stage, file_date, path, line_no FROM base
          UNION ALL SELECT ip, province, city, stage, file_date, path, line_no FROM ev WHERE stage = 1)
    WINDOW w AS (PARTITION BY ip ORDER BY stage, file_date, path, line_no)
)
SELECT ip,
    max(province) FILTER (WHERE pos = total) AS province,
    max(city) FILTER (WHERE pos = total) AS city,
    max(file_date) FILTER (WHERE stage = 1 AND (p_prov IS NULL OR p_prov <> province OR p_city <> city)) AS updated_on
FROM seq GROUP BY ip"""

REFERENCE_SQL.update(
    {
        "read_action_log": READ_ACTION_LOG_SQL,
        "action_totals_by_day": ACTION_TOTALS_BY_DAY_SQL,
        "match_action_head_tail": MATCH_ACTION_HEAD_TAIL_SQL,
        "action_completion_by_type": ACTION_COMPLETION_BY_TYPE_SQL,
        "upsert_visitor_days": UPSERT_VISITOR_DAYS_SQL,
        "merge_geo_updates": MERGE_GEO_UPDATES_SQL,
        "resume_clean_backfill": CLEAN_ACCESS_LOGS_SQL,
    }
)

TOP_REFERERS_FROM_RAW_SQL = (
    _with(RAW_ACCESS_CTE)
    + """
SELECT http_referer, count(*) AS hits FROM kept GROUP BY http_referer
ORDER BY hits DESC, http_referer LIMIT 10"""
)

REFERENCE_SQL["top_referers_from_raw"] = TOP_REFERERS_FROM_RAW_SQL

# Visits with the default pause of 30 minutes; copies of a line count once.
VISIT_CTE = """
timed AS (SELECT DISTINCT ON (path, line_no) * FROM clean WHERE timestamp_ms >= 0),
paused AS (
    SELECT *, coalesce(timestamp_ms - lag(timestamp_ms) OVER w > 1800000, false) AS begins
    FROM timed WINDOW w AS (PARTITION BY mid, user_id ORDER BY timestamp_ms, path, line_no)
),
visited AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY mid, user_id ORDER BY timestamp_ms, path, line_no) AS visit FROM paused
),
visits AS (
    SELECT mid, user_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS hits,
        first(http_referer ORDER BY timestamp_ms, path, line_no) AS entry_referer,
        first(http_request ORDER BY timestamp_ms, path, line_no) AS entry_target,
        last(http_request ORDER BY timestamp_ms, path, line_no) AS exit_target
    FROM visited GROUP BY mid, user_id, visit
)"""

VISIT_SESSIONS_SQL = _with(CLEAN_CTE, VISIT_CTE) + "SELECT * FROM visits"

REVENUE_BY_ENTRY_REFERER_SQL = (
    _with(CLEAN_CTE, VISIT_CTE, ACTION_CTE, ACTION_MATCH_CTE)
    + """
, topups AS (
    SELECT m.head_time, h.mid, h.user_id,
        coalesce(CASE WHEN regexp_full_match(h.param['rmb'], '[+-]?[0-9]+') THEN TRY_CAST(h.param['rmb'] AS BIGINT) END, 0) AS rmb
    FROM matched m JOIN ranked h ON h.seid = m.seid AND h.kind = 'head' AND h.rn = 1
    WHERE m.ugctype = 'topup' AND m.result = 'ok'
),
placed AS (
    SELECT t.*, v.start_ms, v.entry_referer FROM topups t LEFT JOIN visits v
    ON v.mid = t.mid AND v.user_id = t.user_id AND t.head_time BETWEEN v.start_ms AND v.end_ms + 1800000
),
paid AS (
    SELECT entry_referer, count(DISTINCT (mid, user_id, start_ms)) FILTER (WHERE start_ms IS NOT NULL) AS paying_visits,
        count(*) AS topups, CAST(sum(rmb) AS BIGINT) AS rmb_total
    FROM placed GROUP BY entry_referer
),
came AS (SELECT entry_referer, count(*) AS visits FROM visits GROUP BY entry_referer)
SELECT coalesce(c.entry_referer, p.entry_referer) AS entry_referer, coalesce(visits, 0) AS visits,
    coalesce(paying_visits, 0) AS paying_visits, coalesce(topups, 0) AS topups, coalesce(rmb_total, 0) AS rmb_total
FROM came c FULL JOIN paid p ON c.entry_referer IS NOT DISTINCT FROM p.entry_referer"""
)

REFERENCE_SQL.update({"visit_sessions": VISIT_SESSIONS_SQL, "revenue_by_entry_referer": REVENUE_BY_ENTRY_REFERER_SQL})

# All lines of a day once, with what the nightly run reports about it.
DAILY_SITE_REPORTS_SQL = _with(RAW_ACCESS_CTE) + """
, once AS (SELECT DISTINCT log_date, path, line_no, field_count, f[3] AS mid, f[4] AS user_id, f[8] AS http_referer FROM raw),
good AS (SELECT * FROM once WHERE field_count >= 10),
seen AS (SELECT DISTINCT log_date, mid, user_id FROM good),
back AS (
    SELECT s.log_date, count(*) AS visitors, count(t.mid) AS retained
    FROM seen s LEFT JOIN seen t ON t.mid = s.mid AND t.user_id = s.user_id AND t.log_date = s.log_date + 1 GROUP BY s.log_date
),
ranked AS (
    SELECT log_date, http_referer, row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, encode(http_referer)) AS rn
    FROM good GROUP BY log_date, http_referer
),
top AS (SELECT log_date, list(http_referer ORDER BY rn) AS referers FROM ranked WHERE rn <= 10 GROUP BY log_date)
SELECT o.log_date, count(*) FILTER (WHERE field_count >= 10) AS clean_lines, count(*) FILTER (WHERE field_count < 10) AS dropped_lines,
    coalesce(any_value(b.visitors), 0) AS visitors, coalesce(any_value(b.retained), 0) AS retained,
    coalesce(any_value(t.referers), []) AS top_referers
FROM once o LEFT JOIN back b USING (log_date) LEFT JOIN top t USING (log_date) GROUP BY o.log_date"""

REFERENCE_SQL["daily_site_reports"] = DAILY_SITE_REPORTS_SQL

# Clean-log days of every visitor.
CLEAN_LOG_DAYS_CTE = f"""
clean_fields AS (
    SELECT path, string_split(rtrim(line, {TAB}), {TAB}) AS f FROM clean_log WHERE rtrim(line, {TAB}) <> ''
),
clean_days AS (
    SELECT DISTINCT f[4] AS mid, f[5] AS user_id,
        CAST(strptime(regexp_extract(path, 'access/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1), '%Y/%m/%d') AS DATE) AS log_date
    FROM clean_fields WHERE len(f) >= 12
)"""

RETAINED_VISITORS_SQL = _with(CLEAN_LOG_DAYS_CTE) + """
SELECT first_date, second_date, count(*) AS visitors FROM (
    SELECT min(log_date) AS first_date, max(log_date) AS second_date FROM clean_days GROUP BY mid, user_id HAVING count(*) = 2
) GROUP BY ALL"""

WEEKLY_VISITOR_GROWTH_SQL = _with(RAW_ACCESS_CTE, CLEAN_LOG_DAYS_CTE) + """
, active AS (
    SELECT DISTINCT mid, user_id, CAST(date_trunc('week', log_date) AS DATE) AS week
    FROM (SELECT mid, user_id, log_date FROM kept UNION ALL SELECT * FROM clean_days)
),
marked AS (
    SELECT *, lag(week) OVER w AS earlier, lead(week) OVER w AS later FROM active WINDOW w AS (PARTITION BY mid, user_id ORDER BY week)
),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start FROM active)
SELECT week_start, (SELECT count(*) FROM marked WHERE week = week_start) AS visitors,
    (SELECT count(*) FROM marked WHERE week = week_start AND earlier IS NULL) AS new_visitors,
    (SELECT count(*) FROM marked WHERE week = week_start AND earlier = week_start - 7) AS stayed,
    (SELECT count(*) FROM marked WHERE week = week_start AND earlier < week_start - 7) AS came_back,
    (SELECT count(*) FROM marked WHERE week = week_start - 7 AND later IS DISTINCT FROM week_start) AS lost
FROM weeks"""

VISITOR_DAY_BITMAPS_SQL = _with(RAW_ACCESS_CTE) + """
, seen AS (SELECT DISTINCT mid, user_id, log_date FROM kept),
gaps AS (SELECT unnest([1, 7, 14]) AS gap_days)
SELECT gap_days, s.log_date, count(*) AS visitors, count(t.mid) AS retained, count(t.mid) / count(*) AS retention_rate
FROM seen s CROSS JOIN gaps LEFT JOIN seen t ON t.mid = s.mid AND t.user_id = s.user_id AND t.log_date = s.log_date + gap_days
WHERE s.log_date + gap_days <= (SELECT max(log_date) FROM seen) GROUP BY ALL"""

RISING_REFERERS_SQL = _with(RAW_ACCESS_CTE) + """
, once AS (SELECT DISTINCT path, line_no, log_date, http_referer FROM kept),
days AS (SELECT DISTINCT log_date AS d FROM once WHERE log_date > (SELECT min(log_date) FROM once)),
totals AS (SELECT d, count(*) FILTER (WHERE log_date < d) AS all_before, count(*) FILTER (WHERE log_date >= d) AS all_after FROM once, days GROUP BY d),
split AS (
    SELECT http_referer, d, count(*) FILTER (WHERE log_date < d) AS a, count(*) FILTER (WHERE log_date >= d) AS b FROM once, days GROUP BY ALL
),
scored AS (
    SELECT http_referer, d, a / all_before AS share_before, b / all_after AS share_after,
        2 * (CASE WHEN a = 0 THEN 0 ELSE a * ln(a / ((a + b) * all_before / (all_before + all_after))) END
           + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / ((a + b) * all_after / (all_before + all_after))) END) AS score
    FROM split JOIN totals USING (d)
),
near AS (SELECT * FROM scored QUALIFY score >= max(score) OVER (PARTITION BY http_referer) - 0.000001)
SELECT http_referer, d AS changed_on, score, share_before, share_after, score >= 25 AND share_after >= 2 * share_before AS rising
FROM near QUALIFY row_number() OVER (PARTITION BY http_referer ORDER BY d) = 1"""

REQUEST_TEMPLATES_SQL = _with(CLEAN_CTE) + """
, targets AS (
    SELECT http_request AS target, count(*) AS hits, string_split_regex(http_request, '[/?&=]') AS pieces,
        string_split(regexp_replace(http_request, '[^/?&=]', '', 'g'), '') AS cuts
    FROM clean WHERE http_request <> ' ' GROUP BY http_request
),
pieces AS (
    SELECT target, hits, i, pieces[i] AS piece, CASE WHEN i > 1 THEN cuts[i - 1] ELSE '' END AS cut,
        (i > 1 AND cuts[i - 1] = '=') OR regexp_matches(pieces[i], '[0-9]') AS is_value
    FROM (SELECT *, unnest(range(1, len(pieces) + 1)) AS i FROM targets)
),
shapes AS (SELECT target, list(CASE WHEN is_value THEN cut || '=v' ELSE cut || '-' || piece END ORDER BY i) AS shape FROM pieces GROUP BY target),
wild AS (SELECT shape, i FROM pieces JOIN shapes USING (target) WHERE is_value GROUP BY shape, i HAVING count(DISTINCT piece) > 5),
written AS (
    SELECT target, any_value(hits) AS hits, string_agg(cut || CASE WHEN w.i IS NULL THEN piece ELSE '*' END, '' ORDER BY p.i) AS template
    FROM pieces p JOIN shapes s USING (target) LEFT JOIN wild w ON w.shape = s.shape AND w.i = p.i GROUP BY target
)
SELECT template, CAST(sum(hits) AS BIGINT) AS hits, count(*) AS targets FROM written GROUP BY template"""

FREQUENT_PAGE_PATHS_SQL = _with(CLEAN_CTE, VISIT_CTE) + """
, clicks AS (
    SELECT mid, user_id, visit, list(split_part(http_request, '?', 1) ORDER BY timestamp_ms, path, line_no) AS pages FROM visited GROUP BY ALL
),
starts AS (SELECT *, unnest(range(1, len(pages))) AS i FROM clicks),
parts AS (SELECT DISTINCT mid, user_id, visit, pages[i:j] AS pages FROM (SELECT *, unnest(range(i + 1, len(pages) + 1)) AS j FROM starts))
SELECT pages, count(*) AS visits FROM parts GROUP BY pages HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT count(*) FROM clicks)"""

REPAIR_REFERER_COUNTS_SQL = _with(RAW_ACCESS_CTE) + f"""
, logged AS (
    SELECT log_date, http_referer, count(DISTINCT (path, line_no)) AS logged_hits FROM kept WHERE log_date IS NOT NULL GROUP BY ALL
),
count_fields AS (
    SELECT CAST(try_strptime(regexp_extract(path, 'referer_counts/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE) AS log_date,
        string_split(rtrim(line, {TAB}), {TAB}) AS f
    FROM referer_count_lines
),
saved AS (
    SELECT log_date, f[1] AS http_referer, CAST(sum(TRY_CAST(trim(f[2]) AS BIGINT)) AS BIGINT) AS saved_hits FROM count_fields
    WHERE len(f) >= 2 AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
        AND log_date IN (SELECT log_date FROM logged) GROUP BY ALL
)
SELECT log_date, http_referer, saved_hits, logged_hits FROM logged FULL JOIN saved USING (log_date, http_referer)
WHERE saved_hits IS DISTINCT FROM logged_hits"""

REFERENCE_SQL.update({
    "repair_referer_counts": REPAIR_REFERER_COUNTS_SQL,
    "retained_visitors": RETAINED_VISITORS_SQL,
    "weekly_visitor_growth": WEEKLY_VISITOR_GROWTH_SQL,
    "visitor_day_bitmaps": VISITOR_DAY_BITMAPS_SQL,
    "rising_referers": RISING_REFERERS_SQL,
    "request_templates": REQUEST_TEMPLATES_SQL,
    "frequent_page_paths": FREQUENT_PAGE_PATHS_SQL,
})
