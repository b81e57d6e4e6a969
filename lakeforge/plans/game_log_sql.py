"""Expected results as DuckDB SQL, stating what the game-log jobs return.

Each constant reads tables registered as views under their own names and is
compared with the matching job in the tests.  They are written the plain way
(one window per gamer, a theta join for the range lookup) on purpose: they
state results, not plans.
"""

_IP_INT = """CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
  AND try_cast(split_part({c}, '.', 1) AS BIGINT) <= 255 AND try_cast(split_part({c}, '.', 2) AS BIGINT) <= 255
  AND try_cast(split_part({c}, '.', 3) AS BIGINT) <= 255 AND try_cast(split_part({c}, '.', 4) AS BIGINT) <= 255
 THEN try_cast(split_part({c}, '.', 1) AS BIGINT) * 16777216 + try_cast(split_part({c}, '.', 2) AS BIGINT) * 65536
  + try_cast(split_part({c}, '.', 3) AS BIGINT) * 256 + try_cast(split_part({c}, '.', 4) AS BIGINT) END"""

_TOD = """CASE WHEN h <= 2 THEN 'Late at night' WHEN h <= 5 THEN 'Toward morning' WHEN h <= 8 THEN 'Early morning'
  WHEN h <= 10 THEN 'Mid-morning' WHEN h <= 12 THEN 'Late morning' WHEN h <= 14 THEN 'Early afternoon'
  WHEN h <= 16 THEN 'Mid-afternoon' WHEN h <= 18 THEN 'Late afternoon' WHEN h <= 20 THEN 'Early evening'
  ELSE 'Late evening' END"""

ENRICHED_CTE = f"""
located AS (
  SELECT l.*, r.city, r.region, r.country, r.timezone, r.start_ip_int,
         timezone(r.timezone, timezone('UTC', l.datetime_iso8601)) AS ltz
  FROM (SELECT *, {_IP_INT.format(c='ip_address')} AS ip_int FROM loaded_logs
        WHERE datetime_iso8601 IS NOT NULL) l
  JOIN ip_locations r ON l.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
  WHERE r.timezone IS NOT NULL),
enriched AS (
  SELECT ip_address, user_login AS gamer_name, user_event AS game_event_name,
         datetime_iso8601 AS game_event_utc, city, region, country, timezone AS gamer_ltz_name,
         ltz AS game_event_ltz, strftime(ltz, '%a') AS dow_name,
         (SELECT {_TOD} FROM (SELECT hour(ltz) AS h)) AS tod_name,
         load_ltz, log_file_name, log_file_row_id, start_ip_int
  FROM located)"""

ENHANCED_CTE = ENRICHED_CTE + """,
enhanced AS (
  SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
         gamer_ltz_name, game_event_ltz, dow_name, tod_name
  FROM (SELECT *, row_number() OVER (PARTITION BY gamer_name, game_event_utc, game_event_name
                                     ORDER BY load_ltz, log_file_name, log_file_row_id, start_ip_int) AS rn
        FROM enriched) WHERE rn = 1)"""

SESSIONS_CTE = ENHANCED_CTE + """,
sessions AS (
  SELECT gamer_name, login, logout,
         CASE WHEN logout IS NULL THEN 0 ELSE date_diff('minute', login, logout) END AS game_session_length,
         tod_name
  FROM (SELECT gamer_name, game_event_ltz AS login, tod_name,
               lead(game_event_ltz) OVER (PARTITION BY gamer_name ORDER BY game_event_ltz) AS logout
        FROM enhanced))"""

_BAND = """CASE WHEN game_session_length < 10 THEN '< 10 mins' WHEN game_session_length < 20 THEN '10 to 19 mins'
  WHEN game_session_length < 30 THEN '20 to 29 mins' WHEN game_session_length < 40 THEN '30 to 39 mins'
  ELSE '> 40 mins' END"""

ENRICHED_LOGS = f"""WITH {ENRICHED_CTE}
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
       gamer_ltz_name, game_event_ltz, dow_name, tod_name FROM enriched"""

ENHANCED_WITHOUT_GAMER = f"""WITH {ENHANCED_CTE}
SELECT * FROM enhanced WHERE gamer_name IS DISTINCT FROM 'nightowl_prime'"""

SESSION_LENGTHS = f"""WITH {SESSIONS_CTE}
SELECT gamer_name, login, logout, game_session_length FROM sessions"""

SESSION_HEATMAP = f"""WITH {SESSIONS_CTE}
SELECT {_BAND} AS session_length, tod_name FROM sessions WHERE logout IS NOT NULL"""

SESSION_BAND_COUNTS = f"""WITH {SESSIONS_CTE}
SELECT {_BAND} AS session_length, tod_name, count(*) AS sessions
FROM sessions WHERE logout IS NOT NULL GROUP BY ALL"""

LONGEST_SESSIONS = f"""WITH {SESSIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY game_session_length DESC, gamer_name ASC NULLS LAST, login) AS INTEGER) AS rank,
       gamer_name, login, logout, game_session_length
FROM sessions WHERE logout IS NOT NULL
ORDER BY game_session_length DESC, gamer_name ASC NULLS LAST, login LIMIT 10"""

GAMER_SESSION_SUMMARY = f"""WITH {SESSIONS_CTE}
SELECT gamer_name, count(*) AS events, count(logout) AS closed_sessions,
       max(CASE WHEN logout IS NOT NULL THEN game_session_length END) AS longest_session,
       CAST(sum(game_session_length) AS BIGINT) AS total_minutes
FROM sessions GROUP BY gamer_name"""

GAMER_CITIES = f"""WITH {ENHANCED_CTE}
SELECT DISTINCT gamer_name, city FROM enhanced"""

TIME_OF_DAY_TALLY = f"""WITH {ENHANCED_CTE}
SELECT tod_name AS time_of_day, count(*) AS tally FROM enhanced GROUP BY tod_name"""

GAMER_TIMELINES = f"""WITH {ENHANCED_CTE}
SELECT gamer_name,
       string_agg(strftime(game_event_ltz, '%Y-%m-%d %H:%M:%S.%g'), ' / ' ORDER BY game_event_ltz) AS login_and_logout,
       count(*) AS event_count
FROM enhanced GROUP BY gamer_name"""

ENHANCED_ROWS_BY_ZONE = f"""WITH {ENHANCED_CTE}
SELECT gamer_ltz_name, dow_name, count(*) AS events FROM enhanced GROUP BY ALL"""

DAILY_COUNTRY_ACTIVITY = f"""WITH {ENHANCED_CTE}
SELECT CAST(game_event_ltz AS DATE) AS local_date, country, count(*) AS events,
       count(DISTINCT gamer_name) AS gamers,
       CAST(sum(CASE WHEN game_event_name = 'login' THEN 1 ELSE 0 END) AS BIGINT) AS logins
FROM enhanced GROUP BY ALL"""

IP_KEYS = f"""SELECT ip_address, ip_int, ip_int // 65536 AS join_key
FROM (SELECT DISTINCT ip_address, {_IP_INT.format(c='ip_address')} AS ip_int
      FROM loaded_logs WHERE ip_address IS NOT NULL)"""

IP_RANGE_MATCHES = f"""SELECT a.ip_address, r.start_ip_int, r.end_ip_int, r.city, r.region, r.country, r.timezone
FROM (SELECT DISTINCT ip_address, {_IP_INT.format(c='ip_address')} AS ip_int
      FROM loaded_logs WHERE ip_address IS NOT NULL) a
JOIN ip_locations r ON a.ip_int BETWEEN r.start_ip_int AND r.end_ip_int"""

UNLOCATED_LOG_ROWS = f"""SELECT reason, count(*) AS row_count FROM (
  SELECT CASE WHEN ip_address IS NULL THEN 'null'
              WHEN ip_int IS NULL THEN 'invalid'
              WHEN NOT EXISTS (SELECT 1 FROM ip_locations r WHERE l.ip_int BETWEEN r.start_ip_int AND r.end_ip_int)
                THEN 'no_range' END AS reason
  FROM (SELECT ip_address, {_IP_INT.format(c='ip_address')} AS ip_int FROM loaded_logs) l)
WHERE reason IS NOT NULL GROUP BY reason"""

GAMER_EVENT_SEARCH = """SELECT * FROM loaded_logs WHERE contains(lower(user_login), 'nightowl')"""

ROWS_PER_LOG_FILE = """SELECT log_file_name, count(*) AS row_count, max(log_file_row_id) AS max_row_id
FROM loaded_logs GROUP BY log_file_name"""

DUPLICATE_LOG_LOADS = """SELECT log_file_name, CAST(sum(n - 1) AS BIGINT) AS repeated_rows, max(n) AS loads
FROM (SELECT log_file_name, log_file_row_id, count(*) AS n FROM loaded_logs GROUP BY ALL)
WHERE n > 1 GROUP BY log_file_name"""

PENDING_LOG_ROWS = """SELECT * FROM loaded_logs WHERE load_ltz > TIMESTAMPTZ '2025-03-01 00:00:00+00'"""

RESENT_LOG_FILES = """SELECT file_name, original_file_name,
       (epoch_us(delivered_at) - epoch_us(orig_at)) // 1000000 AS delay_seconds
FROM (SELECT file_name, delivered_at,
             first_value(file_name) OVER w AS original_file_name,
             first_value(delivered_at) OVER w AS orig_at,
             row_number() OVER w AS rn
      FROM log_deliveries WINDOW w AS (PARTITION BY body ORDER BY delivered_at, file_name))
WHERE rn > 1"""

RAW_LOG_SEARCH = """SELECT file_name, delivered_at,
       (length(body) - length(replace(body, 'User_Login', ''))) // length('User_Login') AS matches
FROM log_deliveries WHERE contains(body, 'User_Login')"""

ENHANCED_TABLE = f"""WITH {ENHANCED_CTE} SELECT * FROM enhanced"""

LOADED_LOGS = """SELECT * FROM loaded_logs"""

GAMER_ROAMING = f"""WITH {ENHANCED_CTE}
SELECT gamer_name, count(*) AS countries, string_agg(country, ', ' ORDER BY country) AS country_list,
       CAST(sum(n) AS BIGINT) AS events
FROM (SELECT gamer_name, country, count(*) AS n FROM enhanced WHERE country IS NOT NULL GROUP BY ALL)
GROUP BY gamer_name HAVING count(*) > 1"""

PLAYERS_ONLINE_BY_HOUR = """
WITH e AS (SELECT DISTINCT user_login, datetime_iso8601 AS t, user_event AS event FROM loaded_logs
  WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL AND user_event IS NOT NULL),
n AS (SELECT *, lead(t) OVER w AS next_t, lead(event) OVER w AS next_event FROM e WINDOW w AS (PARTITION BY user_login ORDER BY t, event)),
stays AS (SELECT user_login, date_trunc('hour', t) AS first, date_trunc('hour', next_t) AS last FROM n
  WHERE event = 'login' AND next_event = 'logoff'),
hours AS (SELECT *, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour_start FROM stays)
SELECT hour_start, count(DISTINCT user_login) AS players, count(*) FILTER (WHERE hour_start = first) AS arrivals
FROM hours GROUP BY hour_start"""

LOG_DELIVERY_GAPS = """
WITH d AS (SELECT DISTINCT delivered_at AS gap_start FROM log_deliveries),
n AS (SELECT gap_start, lead(gap_start) OVER (ORDER BY gap_start) AS gap_end FROM d)
SELECT gap_start, gap_end, timezone('America/Denver', gap_start::TIMESTAMPTZ) AS gap_start_local,
  timezone('America/Denver', gap_end::TIMESTAMPTZ) AS gap_end_local, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM n WHERE epoch_us(gap_end) - epoch_us(gap_start) > 600000000"""

RESENT_ROWS_LOADED = """
WITH r AS (SELECT DISTINCT log_file_name, concat_ws('|', log_file_row_id, coalesce('t' || datetime_iso8601, '-'), coalesce('e' || user_event, '-'),
    coalesce('u' || user_login, '-'), coalesce('i' || ip_address, '-')) AS line FROM loaded_logs),
f AS (SELECT log_file_name, string_agg(line, chr(10) ORDER BY line) AS content FROM r GROUP BY log_file_name),
o AS (SELECT log_file_name, first_value(log_file_name) OVER (PARTITION BY content ORDER BY loaded, log_file_name) AS original_file_name
  FROM f JOIN (SELECT log_file_name, min(load_ltz) AS loaded FROM loaded_logs GROUP BY log_file_name) USING (log_file_name))
SELECT log_file_name, log_file_row_id, load_ltz, datetime_iso8601, user_event, user_login, ip_address, original_file_name
FROM loaded_logs JOIN o USING (log_file_name) WHERE log_file_name <> original_file_name"""

GAMER_RETENTION = """
WITH w AS (SELECT DISTINCT user_login, date_trunc('week', datetime_iso8601)::DATE AS week FROM loaded_logs
  WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_login) AS cohort_week FROM w),
n AS (SELECT cohort_week, count(DISTINCT user_login) AS cohort_gamers FROM c GROUP BY cohort_week)
SELECT cohort_week, (week - cohort_week) // 7 AS week_number, count(*) AS gamers, any_value(cohort_gamers) AS cohort_gamers
FROM c JOIN n USING (cohort_week) GROUP BY cohort_week, week_number"""

EVENTS_LOCATED_LATER = """
WITH located AS (SELECT DISTINCT l.user_login AS gamer_name, l.datetime_iso8601 AS game_event_utc, l.user_event AS game_event_name, i.join_key % 2 = 0 AS early
  FROM loaded_logs l JOIN ip_locations i ON i.timezone IS NOT NULL AND l.datetime_iso8601 IS NOT NULL
   AND regexp_full_match(l.ip_address, '[0-9]{1,3}(\\.[0-9]{1,3}){3}')
   AND list_reduce([x::BIGINT FOR x IN string_split(l.ip_address, '.')], lambda a, b: a * 256 + b) BETWEEN i.start_ip_int AND i.end_ip_int
   AND list_max([x::INT FOR x IN string_split(l.ip_address, '.')]) <= 255)
SELECT gamer_name, game_event_utc, game_event_name, NOT bool_or(early) AS added_later FROM located GROUP BY ALL"""
