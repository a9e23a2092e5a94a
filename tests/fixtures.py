"""A small scenario of subscribers, each with a story about February and March 2017.

All rows are made up for the tests, and the expected results are worked out by
hand from the stories.
"""

from __future__ import annotations

from churnlab import schemas

#: msno, city, age, gender, channel, registration day
MEMBERS = [
    ("loyal", 13, 41, "female", 3, 20160101),
    ("lapsed", 1, 0, None, 7, 20160131),
    ("returned", 5, 25, "male", 4, 20150610),
    ("cancelled", 22, 52, "", 9, 20161201),
    ("silent", 1, 33, "female", 7, 20140405),
]

#: msno, method, plan days, list price, paid, auto-renew, paid on, expires, cancels
TRANSACTIONS = [
    # Renews on the day after each expiry, at 10 below the list price.
    ("loyal", 38, 30, 150.0, 140.0, 1, 20170115, 20170214, 0),
    ("loyal", 38, 30, 150.0, 140.0, 1, 20170215, 20170317, 0),
    ("loyal", 38, 30, 150.0, 140.0, 1, 20170318, 20170417, 0),
    # Never pays again.
    ("lapsed", 20, 30, 99.0, 99.0, 0, 20170110, 20170209, 0),
    # Is away for 52 days.
    ("returned", 20, 7, 35.0, 35.0, 0, 20170131, 20170207, 0),
    ("returned", 12, 30, 120.0, 100.0, 0, 20170331, 20170430, 0),
    # Renews, but takes it back within the week.
    ("cancelled", 41, 30, 149.0, 149.0, 1, 20170120, 20170219, 0),
    ("cancelled", 41, 30, 149.0, 149.0, 1, 20170220, 20170225, 1),
    # Pays but never listens.
    ("silent", 9, 30, 80.0, 80.0, 0, 20170125, 20170224, 0),
    ("silent", 9, 30, 80.0, 80.0, 0, 20170225, 20170327, 0),
]

#: "cancelled" began to listen a day after the last day that counts as established.
#: msno, day, songs by share played (five classes), distinct songs, seconds
LOGS = [
    ("loyal", 20160201, 2, 0, 1, 0, 20, 15, 5000.0),
    ("loyal", 20170202, 5, 3, 0, 1, 30, 26, 7400.5),
    ("lapsed", 20160105, 7, 0, 0, 0, 0, 7, 90.25),
    ("returned", 20160301, 0, 4, 2, 2, 8, 10, 2100.0),
    ("returned", 20170205, 1, 0, 0, 0, 1, 2, 260.0),
    ("returned", 20170401, 1, 1, 1, 1, 1, 5, 700.0),
    ("cancelled", 20160302, 3, 3, 3, 3, 3, 14, 1500.0),
]


def frames(spark):
    return (spark.createDataFrame(MEMBERS, schemas.MEMBERS),
            spark.createDataFrame(TRANSACTIONS, schemas.PAYMENT_TXNS),
            spark.createDataFrame(LOGS, schemas.USER_LOGS))


#: User -> (calendar label, grace-period label).
EXPECTED_LABELS = {"loyal": (0, 0), "lapsed": (1, 1), "returned": (0, 1), "cancelled": (1, 1), "silent": (0, 0)}

#: User -> (days registered, always auto-renew, mean discount, churn, means of the five
#: listening counts, their sums, payment methods).
EXPECTED_COHORT = {
    "loyal": (397, 1, 10.0, 0, (3, 1, 0, 0, 20), (7, 3, 1, 1, 41), {38}),
    "lapsed": (367, 0, 0.0, 1, (7, 0, 0, 0, 7), (7, 0, 0, 0, 7), {20}),
    "returned": (602, 0, 10.0, 0, (0, 1, 1, 1, 5), (2, 5, 3, 3, 17), {12, 20}),
}
