"""Algebraic laws of the summaries over the raw tables."""

from lakeworks.plans import weather


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_coarsened_monthly_summary_equals_direct_summary(spark, sf01):
    assert _same(weather.site_extremes_from_monthly(spark, sf01), weather.site_extremes(spark, sf01))
    direct = weather.weather_readings(spark, sf01)
    from lakeworks.operators.aggregate import extremes_by_key
    from lakeworks.functions.timeparts import month_of, year_of

    by_month = extremes_by_key(direct, [year_of("time").alias("year"), month_of("time").alias("month")],
                               "temperature_2m")
    assert _same(weather.month_extremes_from_monthly(spark, sf01), by_month)


def test_monthly_counts_add_up_to_site_counts(spark, sf01):
    monthly = weather.monthly_reading_stats(spark, sf01).groupBy("latitude", "longitude").sum("measurements")
    direct = weather.weather_readings(spark, sf01).where("temperature_2m IS NOT NULL") \
        .groupBy("latitude", "longitude").count()
    assert _same(monthly.withColumnRenamed("sum(measurements)", "count"), direct)
