"""Expected results as DuckDB SQL, stating what the tweet jobs return."""

_DOCS = """docs AS (
  SELECT j, CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS tweet_id,
         json_extract_string(j, '$.user.name') AS user_name
  FROM (SELECT CAST(raw_status AS JSON) AS j FROM tweets WHERE json_valid(raw_status)))"""

_CREATED = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
   THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ')
   WHEN regexp_full_match({c}, '[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}')
   THEN CAST(timezone('UTC', try_strptime({c}, '%a %b %d %H:%M:%S %z %Y')) AS TIMESTAMP) END"""

TWEET_HASHTAGS = f"""WITH {_DOCS}
SELECT user_name, tweet_id, json_extract_string(h, '$.text') AS hashtag_used
FROM docs, unnest(CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY'
                       THEN CAST(json_extract(j, '$.entities.hashtags') AS JSON[]) END) AS t(h)"""

TWEET_URLS = f"""WITH {_DOCS}
SELECT user_name, tweet_id, json_extract_string(u, '$.display_url') AS url_used
FROM docs, unnest(CASE WHEN json_type(j, '$.entities.urls') = 'ARRAY'
                       THEN CAST(json_extract(j, '$.entities.urls') AS JSON[]) END) AS t(u)"""

TWEET_FIRST_HASHTAG = f"""WITH {_DOCS}
SELECT tweet_id, json_extract_string(j, '$.entities.hashtags[0].text') AS first_hashtag
FROM docs WHERE json_extract_string(j, '$.entities.hashtags[0].text') IS NOT NULL"""

TWEET_DATES = f"""WITH {_DOCS}
SELECT tweet_id, CAST({_CREATED.format(c="json_extract_string(j, '$.created_at')")} AS DATE) AS created_date
FROM docs"""

_TYPED = f"""typed AS (
  SELECT tweet_id, any_value(created_at) AS created_at, any_value(user_name) AS user_name,
         any_value(screen_name) AS screen_name, any_value(tweet_text) AS tweet_text, any_value(lang) AS lang,
         any_value(hashtag_count) AS hashtag_count, any_value(url_count) AS url_count
  FROM (SELECT tweet_id, {_CREATED.format(c="json_extract_string(j, '$.created_at')")} AS created_at,
               user_name, json_extract_string(j, '$.user.screen_name') AS screen_name,
               json_extract_string(j, '$.text') AS tweet_text, json_extract_string(j, '$.lang') AS lang,
               CAST(CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY'
                         THEN json_array_length(j, '$.entities.hashtags') ELSE 0 END AS INTEGER) AS hashtag_count,
               CAST(CASE WHEN json_type(j, '$.entities.urls') = 'ARRAY'
                         THEN json_array_length(j, '$.entities.urls') ELSE 0 END AS INTEGER) AS url_count
        FROM docs WHERE tweet_id IS NOT NULL)
  GROUP BY tweet_id)"""

TYPED_TWEETS = f"""WITH {_DOCS}, {_TYPED} SELECT * FROM typed"""

HASHTAG_TALLY = f"""WITH tags AS ({TWEET_HASHTAGS})
SELECT lower(hashtag_used) AS hashtag, count(DISTINCT tweet_id) AS tweets, count(DISTINCT user_name) AS users
FROM tags GROUP BY 1"""

TWEET_USER_ACTIVITY = f"""WITH {_DOCS}, {_TYPED}
SELECT screen_name, CAST(created_at AS DATE) AS created_date, count(*) AS tweets,
       CAST(sum(CASE WHEN hashtag_count > 0 THEN 1 ELSE 0 END) AS BIGINT) AS with_hashtags,
       CAST(sum(CASE WHEN url_count > 0 THEN 1 ELSE 0 END) AS BIGINT) AS with_urls
FROM typed GROUP BY ALL"""
