"""Tweet jobs against SQL stating their expected results, plus nested-document edge cases."""

import pytest

from lakeforge.plans import tweet_sql as sql
from lakeforge.plans import tweets
from support import assert_same, duckdb_over

CASES = [
    (tweets.tweet_hashtags, sql.TWEET_HASHTAGS),
    (tweets.tweet_urls, sql.TWEET_URLS),
    (tweets.tweet_first_hashtag, sql.TWEET_FIRST_HASHTAG),
    (tweets.tweet_dates, sql.TWEET_DATES),
    (tweets.typed_tweets, sql.TYPED_TWEETS),
    (tweets.tweet_hashtag_tally, sql.HASHTAG_TALLY),
    (tweets.tweet_user_activity, sql.TWEET_USER_ACTIVITY),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small, job, query):
    assert_same(job(spark, small), duckdb_over(small), query)


def test_nested_edge_cases(spark):
    # Made-up tweet documents for the test.
    raw = [
        '{"id": 9007199254740993, "user": {"name": "A"}, "entities": {"hashtags": [{"text": "Ünï"}, {"text": "x"}], "urls": []}}',
        '{"id": 5, "user": null, "entities": {"hashtags": null}}',
        '{"id": 6}',
        '{"id": 7, "entities": {"hashtags": []}}',
        'not json',
    ]
    df = spark.createDataFrame([(r,) for r in raw], "raw_status string")
    tags = sorted(tuple(r) for r in tweets.hashtags(df).collect())
    assert tags == [("A", 9007199254740993, "x"), ("A", 9007199254740993, "Ünï")]
    typed = {r.tweet_id: r for r in tweets.typed(df).collect()}
    assert set(typed) == {9007199254740993, 5, 6, 7}
    assert typed[5].hashtag_count == 0 and typed[5].user_name is None
