"""Daily revenue against rows worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

from bayline.operators.reports import revenue_by_location_day


def test_revenue_by_location_day(spark):
    day = datetime(2024, 5, 1, 9)
    stays = spark.createDataFrame(
        [(1, 7, day, "paid", D("4.00")), (1, 7, day, "paid", D("4.00")), (2, 7, day, "unpaid", D("9.00")),
         (3, 99, day, "paid", None)],
        "occupancy_id long, space_id long, time_in timestamp_ntz, payment_status string, amount_paid decimal(10,2)")
    spaces = spark.createDataFrame([(7, 1)], "space_id long, location_id long")
    bookings = spark.createDataFrame(
        [(1, day, datetime(2024, 5, 1, 17, 30), "paid", D("14.40")), (2, day, datetime(2024, 5, 1, 10), "paid", D("2.00")),
         (2, day, day, None, D("5.00"))],
        "location_id long, start_time timestamp_ntz, end_time timestamp_ntz, payment_status string, amount_paid decimal(10,2)")
    got = {tuple(r) for r in revenue_by_location_day(stays, spaces, bookings).collect()}
    may = date(2024, 5, 1)
    assert got == {(1, may, D("4.00"), D("14.40"), D("1.60")), (2, may, D("0.00"), D("2.00"), D("0.00")),
                   (None, may, D("0.00"), D("0.00"), D("0.00"))}
