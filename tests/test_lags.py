"""Arrival lags at the limit of a day."""

import datetime as dt

from surveylab.operators.reports import arrival_lags


def test_less_than_a_second_over_a_day_is_late(spark):
    sent = dt.datetime(2024, 5, 1, 12, 0, 0, 100_000)
    day = dt.timedelta(days=1)
    rows = [(sent, sent + day), (sent, sent + day + dt.timedelta(microseconds=800_000)), (sent, sent)]
    found = arrival_lags(spark.createDataFrame(rows, "submitted_at timestamp, received_at timestamp"), "made up").first()
    assert (found.n, found.n_late, found.max_lag) == (3, 1, 86_400)
