"""Anomaly detection on daily order volumes."""

import datetime as dt

from cartloom.quality.volumes import detect_volume_anomalies
from cartloom.schemas import ORDERS
from tests.building import parse_timestamp, make_dataframe, rows
from tests.comparing import assert_same_rows


def test_flags_missing_day_and_spike_but_not_weekends_or_duplicates(spark):
    days = [
        parse_timestamp("2018-01-01") + dt.timedelta(offset) for offset in range(49)
    ]
    counts = {day: 5 if day.weekday() >= 5 else 40 for day in days} | {
        days[3]: 200,
        days[29]: 0,
        days[37]: 100,
    }
    order_rows = [
        (f"{day}/{index}", day)
        for day, count in counts.items()
        for index in range(count)
    ]
    dirty_rows = order_rows[-1:] * 100 + [(None, days[40])] * 100 + [("undated", None)]
    result = detect_volume_anomalies(
        make_dataframe(
            spark,
            ORDERS,
            rows("order_id order_purchase_timestamp", *order_rows, *dirty_rows),
        )
    )
    assert_same_rows(
        result,
        [(days[29].date(), 0, 40.0, "low"), (days[37].date(), 100, 40.0, "high")],
    )
