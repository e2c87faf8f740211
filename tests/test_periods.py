import datetime as dt

from pyspark.sql import functions as F

from vitalflow.functions import periods


def test_cutoff_and_labels():
    assert periods.midnight_ms("2024-01-15") == 1705276800000
    assert periods.day_label("2024-01-15") == "15012024"
    assert periods.day_label(dt.date(2024, 9, 9)) == "09092024"
    assert periods.day_label("2024-10-10") == "10102024"
    assert periods.month_label("2024-01-15") == "012024"


def test_daylight_saving_day_is_23_hours():
    start = periods.midnight_ms("2024-03-10", "America/New_York")
    assert start == 1710046800000
    assert periods.next_midnight_ms("2024-03-10", "America/New_York") - start == 23 * 3600 * 1000


def test_local_date_columns_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        # 2026-11-08 00:00 UTC is still 2026-11-07 in New York.
        row = (
            spark.range(1)
            .select(F.lit(1794096000000).alias("t"))
            .select(
                periods.local_date("t", "America/New_York").alias("ny"),
                periods.local_date("t", "UTC").alias("utc"),
                periods.local_midnight_ms(F.lit(dt.date(2026, 11, 1)), "America/New_York").alias("m"),
                periods.local_date(F.lit(-1), "UTC").alias("before_epoch"),
            )
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.ny == dt.date(2026, 11, 7)
    assert row.utc == dt.date(2026, 11, 8)
    assert row.m == periods.midnight_ms("2026-11-01", "America/New_York")
    assert row.before_epoch == dt.date(1969, 12, 31)
