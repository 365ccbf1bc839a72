"""Test profiling of the feed's JSON keys, using synthetic responses."""

import json
from datetime import date

from furlong.audits.drift import feed_key_census
from furlong.schemas import LANDED_FEED
from tests.support import at, record_batch_sizes, make_dataframe


def test_feed_key_census_limits_batch_size_and_preserves_session_config(
    spark, monkeypatch
):
    day = date(2020, 1, 4)
    body = json.dumps({"note": "x" * 50_000})
    responses = [
        {"feed_date": day, "landed_at": at(minute), "attempt": 1, "body": body}
        for minute in range(200)
    ]
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    batch_sizes = record_batch_sizes(spark, monkeypatch)
    original_value = spark.conf.get(config_key)
    key_stats = feed_key_census(
        make_dataframe(spark, LANDED_FEED, responses).coalesce(1)
    )
    assert key_stats.collect() == [("note", "string", 200, 200, day, day)]
    assert max(batch_sizes) < 2 << 20
    assert spark.conf.get(config_key) == original_value
