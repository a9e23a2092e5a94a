"""Scoring requests followed until the member renews or the window closes."""

import datetime as dt

from churnlab import schemas
from churnlab.functions.dates import utc_day
from churnlab.streaming.outcomes import request_outcomes, start_following

DAY = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc)


def ask(spark, folder, requests):
    """Requests (identifier, user, day sent, day received), made up for the test."""
    rows = [(i, user, DAY + dt.timedelta(days=sent, hours=23), DAY + dt.timedelta(days=received, hours=23), None)
            for i, user, sent, received in requests]
    spark.createDataFrame(rows, schemas.SCORE_REQUESTS).coalesce(1).write.mode("append").parquet(folder)


def pay(spark, folder, file_name, landed, payments):
    """A feed file of payments (user, day, cancelled), made up for the test."""
    lines = ["header", *(f"{user},41,30,149,149,1,{day},20170601,{cancelled}" for user, day, cancelled in payments)]
    rows = [("transactions", file_name, i, line, DAY + dt.timedelta(days=landed)) for i, line in enumerate(lines, start=1)]
    spark.createDataFrame(rows, schemas.FEED_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_outcomes_follow_late_and_repeated_files(spark, tmp_out):
    asked, lines, out, state = (f"{tmp_out}/{name}" for name in ("asked", "lines", "out", "state"))

    def follow():
        for stream in start_following(spark, asked, lines, out, state):
            stream.awaitTermination()
        return {r.request_id: (r.msno, r.renewed_on, r.renewed) for r in request_outcomes(spark, out).collect()}

    # The window of a request of 1 March ends on 30 March.
    ask(spark, asked, [(1, "a", 0, 0), (2, "b", 0, 0), (3, "c", 0, 0), (4, "A", 0, 0), (5, "a", 1, 1)])
    pay(spark, lines, "march.csv", 29, [("a", 20170228, 0), ("a", 20170320, 0), ("a", 20170301, 1), ("b", 20170329, 1)])
    assert follow() == {1: ("a", 20170320, 1), 2: ("b", None, None), 3: ("c", None, None), 4: ("A", None, None), 5: ("a", 20170320, 1)}

    # A payment that counts for no one shows that 30 March is over.  A retry that was received
    # first moves a request back, a late file brings a renewal, and a repeated one nothing.
    ask(spark, asked, [(3, "c", 9, 9), (5, "a", -40, 0)])
    pay(spark, lines, "end.csv", 30, [("x", 20170330, 1), ("c", "not a day", 0)])
    pay(spark, lines, "late.csv", 2, [("b", 20170330, 0), ("b", 20170331, 0), ("b", 20170331, 0)])
    pay(spark, lines, "march.csv", 50, [("c", 20170302, 0)])
    expected = {1: ("a", 20170320, 1), 2: ("b", 20170330, 1), 3: ("c", None, 0), 4: ("A", None, 0), 5: ("a", None, 0)}
    assert follow() == expected
    assert follow() == expected


def test_without_payments_every_window_is_open(spark, tmp_out):
    asked, lines = f"{tmp_out}/asked", f"{tmp_out}/lines"
    ask(spark, asked, [(1, "a", 0, 0)])
    pay(spark, lines, "empty.csv", 0, [])
    for stream in start_following(spark, asked, lines, f"{tmp_out}/out", f"{tmp_out}/state"):
        stream.awaitTermination()
    assert [(r.renewed_on, r.renewed) for r in request_outcomes(spark, f"{tmp_out}/out").collect()] == [(None, None)]


def test_days_are_utc_in_any_time_zone(spark):
    time = spark.createDataFrame([(DAY + dt.timedelta(hours=23, minutes=59),), (DAY,)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
    try:
        assert {r.day for r in time.select(utc_day(time.t).alias("day")).collect()} == {DAY.date()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
