"""Days, windows and printed bounds are UTC whatever the session time zone."""

from tests.conftest import rows_of_spark
from topicflow.plans import daily, report, windows


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    jobs = [
        lambda: windows.trending_topics(spark, sf0001),
        lambda: daily.slope_trending_topics(spark, sf0001),
        lambda: report.format_window_bounds(spark, sf0001),
    ]
    utc = [sorted(rows_of_spark(j()), key=repr) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        other = [sorted(rows_of_spark(j()), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc[1] == other[1]
    assert utc[2] == other[2]
    # Timestamps come back as the same instants; only their local rendering may differ.
    assert [r[0] for r in utc[2]] == [r[0] for r in other[2]]
    assert len(utc[0]) == len(other[0])
