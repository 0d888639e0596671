"""The temperature forecast against the mean of earlier years."""

from pyspark.sql import functions as F

from lakeworks.plans import climate, feed
from lakeworks.sources.feed import feed_readings


def test_forecast_beats_the_mean_threefold_and_covers_2023(spark, sf01):
    rows = climate.temperature_forecast_2023(spark, sf01).cache()
    latest = feed.latest_readings(spark, sf01).where(climate.usable())
    means = latest.where("time < '2023'").groupBy("latitude", "longitude").agg(F.avg("temperature_2m").alias("mean"))
    both = rows.join(means, ["latitude", "longitude"])
    error, plain = both.agg(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))), F.sqrt(F.avg(F.pow(F.col("mean") - F.col("actual"), 2)))).first()
    assert 3 * error <= plain
    assert rows.count() == latest.where("time LIKE '2023%'").join(means, ["latitude", "longitude"]).count()
    assert rows.where("predicted IS NULL OR isnan(predicted)").count() == 0


def test_unusable_readings_are_set_aside(spark, sf01):
    """Every message with a site is in the series or in the quarantine, also without a time."""
    before = {t.name for t in spark.catalog.listTables() if t.name.startswith("quarantined_readings_")}
    climate.climate_anomaly_report(spark, sf01)
    new, = {t.name for t in spark.catalog.listTables() if t.name.startswith("quarantined_readings_")} - before
    aside = spark.table(new).where("from_message")
    sited = feed_readings(spark, sf01, need_time=False)
    assert aside.count() == sited.where(~climate.usable()).count()
    assert aside.where("time IS NULL").count() == sited.count() - feed_readings(spark, sf01).count() > 0
