"""Physical plan checks: filters reach the scan and the summaries stay in the JVM."""

from lakeworks.plans import feed, weather


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_offset_range_filters_reach_the_scan(spark, sf001):
    plan = _plan(feed.feed_offset_range_read(spark, sf001))
    assert "PushedFilters" in plan and "offset" in plan.split("PushedFilters")[1][:300]


def test_point_lookup_pushes_the_site_filter(spark, sf001):
    plan = _plan(weather.site_point_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), EqualTo(latitude" in plan


def test_summaries_have_no_python_and_aggregate_partially(spark, sf001):
    for df in (weather.monthly_reading_stats(spark, sf001), feed.feed_latest_by_key(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("HashAggregate") >= 2 or plan.count("ObjectHashAggregate") >= 2 or "partial" in plan.lower()


def test_feed_payload_is_parsed_once_per_message(spark, sf001):
    plan = _plan(feed.feed_row_count(spark, sf001))
    assert plan.count("parseJson") == 1


def test_site_lookup_join_is_not_forced_to_broadcast(spark, sf001):
    plan = weather.readings_with_site_names(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
