"""Streams equal their batch forms however they are split, and restarts add nothing twice."""

import os

from pyspark.sql import functions as F

from lakeworks.plans.streams import fan_out, land_rate_limited
from lakeworks.sources.feed import feed_stream, feed_readings
from lakeworks.streaming import jobs as J


def _segments(spark, sf001, tmp_path, rows_per_file):
    out = str(tmp_path / "log")
    feed = spark.read.parquet(os.path.join(sf001, "reading_feed.parquet"))
    feed.repartitionByRange("partition", "offset").write.option("maxRecordsPerFile", rows_per_file).parquet(out)
    return out


def test_split_stream_equals_batch_and_restart_adds_nothing(spark, sf001, tmp_path):
    log = _segments(spark, sf001, tmp_path, 300)
    from lakeworks.sources.lake import LakeTable

    ckpt = str(tmp_path / "ckpt")
    table = LakeTable.create_empty(spark, "split_stream_stats", str(tmp_path / "stats"),
                                   "latitude double, longitude double, year string, month string, "
                                   "Measurements bigint, Min_Temp double, Max_Temp double")
    for _ in range(2):
        stream = feed_stream(spark, log, max_files_per_trigger=2)
        J.run_to_end(J.snapshot_each_batch(J.stream_monthly_stats(J.decoded(stream)), table, ckpt))
    batch = J.stream_monthly_stats(feed_readings(spark, sf001))
    streamed = table.read()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_rate_limited_batches_stay_under_the_cap(spark, sf001, tmp_path):
    log = _segments(spark, sf001, tmp_path, 500)
    landed = land_rate_limited(spark, log, max_files_per_trigger=1)
    expected = feed_readings(spark, sf001).count()
    assert landed.count() == expected
    query = J.land(J.decoded(feed_stream(spark, log, max_files_per_trigger=1)), str(tmp_path / "batches"), str(tmp_path / "state"))
    J.run_to_end(query)
    sizes = [p["numInputRows"] for p in query.recentProgress]
    assert 0 < max(sizes) <= 500 and sum(sizes) == spark.read.parquet(log).count()


def test_folders_of_a_log_land_side_by_side(spark, sf001, tmp_path):
    for name in ("one", "two"):
        (tmp_path / name).mkdir()
    landed = land_rate_limited(spark, [_segments(spark, sf001, tmp_path / name, 500) for name in ("one", "two")])
    once = J.with_parts(feed_readings(spark, sf001))
    twice = once.unionByName(once)
    assert landed.count() == twice.count() and landed.exceptAll(twice).count() == 0
    assert land_rate_limited(spark, []).columns == landed.columns


def test_changelog_continues_over_batches_and_restarts(spark, sf001, tmp_path):
    from lakeworks.plans.streams import extremes_changelog
    from lakeworks.sources.feed import MESSAGE_ORDER
    from lakeworks.streaming.changelog import changelog_each_batch, read_changelog

    feed = spark.read.parquet(os.path.join(sf001, "reading_feed.parquet")).orderBy(*MESSAGE_ORDER)
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    for part in (feed.limit(feed.count() // 2), feed.offset(feed.count() // 2)):
        part.coalesce(1).write.mode("append").parquet(log)
        stream = J.decoded(feed_stream(spark, log, max_files_per_trigger=1), keep=MESSAGE_ORDER)
        J.run_to_end(changelog_each_batch(stream, J.SITE_KEY, list(MESSAGE_ORDER), "temperature_2m", out, str(tmp_path / "ckpt")))
    expected = extremes_changelog(spark, sf001)
    got = read_changelog(spark, out).select(expected.columns)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_fan_out_reaches_all_three_sinks(spark, sf001):
    routes = fan_out(spark, sf001)
    count = feed_readings(spark, sf001).count()
    assert routes["raw"].count() == count and routes["warehouse"].count() == count
    assert routes["windows"].count() > 0


def test_landing_twice_from_one_checkpoint_keeps_one_copy(spark, sf001, tmp_path):
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "landed")
    for _ in range(3):
        stream = feed_stream(spark, sf001, glob="reading_feed.parquet")
        J.run_to_end(J.land(J.with_parts(J.decoded(stream)), out, ckpt))
    assert spark.read.parquet(out).count() == feed_readings(spark, sf001).count()
    assert spark.read.parquet(out).where(F.col("hour").rlike("^[0-9]{2}:[0-9]{2}$")).count() > 0


def test_stream_merge_does_not_depend_on_batch_order(spark, sf001, tmp_path):
    from lakeworks.operators.series import latest_by_key
    from lakeworks.sources.feed import MESSAGE_ORDER
    from lakeworks.sources.lake import LakeTable

    feed = spark.read.parquet(os.path.join(sf001, "reading_feed.parquet"))
    log = str(tmp_path / "log")
    # newest messages first: later batches bring older messages for the same keys
    feed.orderBy(F.col("timestamp").desc()).coalesce(1).write.option("maxRecordsPerFile", 400).parquet(log)
    empty = ("latitude double, longitude double, time string, temperature_2m double, timestamp timestamp, "
             "partition int, offset bigint")
    table = LakeTable.create_empty(spark, "stream_merge_order_test", str(tmp_path / "t"), empty)
    stream = J.decoded(feed_stream(spark, log, max_files_per_trigger=1), keep=MESSAGE_ORDER)
    J.run_to_end(J.latest_wins_each_batch(stream, table, J.READING_KEY, ["temperature_2m"], list(MESSAGE_ORDER),
                                          str(tmp_path / "ckpt")))
    expected = latest_by_key(feed_readings(spark, sf001, keep=MESSAGE_ORDER), J.READING_KEY, ["temperature_2m"],
                             list(MESSAGE_ORDER))
    got = table.read().select(*J.READING_COLS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
