"""Peaks, visits, visitors, published counts and the forecast against plain sweeps and hand-made rows."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bayline.operators import usage
from bayline.plans import queries
from bayline.sources.tables import load_tables
from table_helpers import data_dir, duck

WALK_IN = "occupancy_id long, space_id long, vehicle_id long, time_in timestamp_ntz, time_out timestamp_ntz"
BOOKED = WALK_IN.replace("occupancy_id", "booked_stay_id")
BAY = "space_id long, location_id long, is_disabled boolean"


def at(day, hour, minute=0, second=0):
    return datetime(2024, 5, day, hour, minute, second)


def tables(spark, walk_ins, booked, bays):
    return (spark.createDataFrame(walk_ins, WALK_IN), spark.createDataFrame(booked, BOOKED), spark.createDataFrame(bays, BAY))


def test_peak_equals_a_plain_sweep(spark):
    """One car park has most stays; some are open, last for days, repeat or end before they begin."""
    rng = random.Random(2)
    bays = [(i, 1 if i < 14 else 2 + i % 3, rng.choice([False] * 5 + [True, None])) for i in range(20)]
    rows = []
    for i in range(700):
        begin = at(1, 0) + timedelta(seconds=rng.randrange(6 * 86400))
        length = timedelta(seconds=rng.choice([0, -60, 3600, rng.randrange(7200), rng.randrange(200000)]))
        rows.append((i, rng.randrange(22), 5, begin, None if rng.random() < 0.01 else begin + length))
    rows += rows[:20] + [(900, 3, 5, at(2, 8), at(3, 0)), (901, 3, 5, at(3, 0), at(3, 9))]
    parks = spark.createDataFrame([(1,), (2,), (3,), (4,), (9,)], "location_id long")
    got = usage.peak_occupancy(*tables(spark, rows[::2], rows[1::2], bays), parks).collect()
    where = {b: loc for b, loc, off in bays if off is False}
    far = datetime(9999, 1, 1)
    stays = [(where[b], b, s, e or far) for _, b, _, s, e in rows if b in where and (e or far) > s]
    days = [date(2024, 5, 1) + timedelta(days=i) for i in range((max(r[3] for r in rows).date() - date(2024, 5, 1)).days + 1)]
    want = {}
    for park in (1, 2, 3, 4, 9):
        here = [s for s in stays if s[0] == park]
        for day in days:
            midnight = datetime(day.year, day.month, day.day)
            moments = sorted({midnight} | {s for _, _, s, _ in here if s.date() == day})
            counts = [(len({b for _, b, s, e in here if s <= m < e}), m) for m in moments]
            most = max(c for c, _ in counts)
            want[park, day] = (most, next(m for c, m in counts if c == most) if most else None)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want and len(got) == len(want)


def test_peak_without_stays(spark):
    parks = spark.createDataFrame([(1,)], "location_id long")
    got = usage.peak_occupancy(*tables(spark, [], [], [(1, 1, False)]), parks)
    assert got.columns == ["location_id", "day", "peak", "peak_at"] and got.count() == 0


def test_visits_by_hand(spark):
    walk_ins = [(1, 7, 5, at(1, 8), at(1, 9)), (1, 7, 5, at(1, 8), at(1, 9)), (2, 8, 5, at(1, 9, 29), at(1, 9, 40)),
                (3, 7, 5, at(1, 10, 10), at(1, 10, 20)),                    # exactly half an hour later: a new visit
                (4, 7, 6, at(1, 22), at(2, 7)), (5, 7, 6, at(1, 23), at(1, 23, 5)),
                (6, 99, 6, at(2, 7, 10), None),                             # unknown bay, never closed
                (7, 7, 6, at(2, 7, 40), at(2, 7))]                          # half an hour after the open stay's start
    booked = [(1, 9, 6, at(2, 0, 30), at(2, 1))]
    bays = [(7, 1, False), (8, 2, False), (9, 2, False)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in usage.vehicle_visits(*tables(spark, walk_ins, booked, bays)).collect()}
    assert got == {(5, at(1, 8)): (at(1, 9, 40), 2, 2, False), (5, at(1, 10, 10)): (at(1, 10, 20), 1, 1, False),
                   (6, at(1, 22)): (at(2, 7, 10), 4, 2, True), (6, at(2, 7, 40)): (at(2, 7, 40), 1, 1, False)}


def test_visitors_stay_within_the_stated_error(spark):
    root = data_dir("sf0.1")
    got = {(r[0], r[1]): r[2] for r in queries.visitor_counts(spark, root).collect()}
    exact = duck(root).sql("""
        WITH arrivals AS (SELECT DISTINCT location_id, vehicle_id, CAST(time_in AS DATE) AS d FROM (
                SELECT space_id, vehicle_id, time_in FROM parking_occupancy
                UNION ALL SELECT space_id, vehicle_id, time_in FROM booked_stays) JOIN parking_spaces USING (space_id)),
             days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM arrivals)
        SELECT l.location_id, day, count(DISTINCT vehicle_id) FROM parking_locations l CROSS JOIN days
        LEFT JOIN arrivals a ON a.location_id = l.location_id AND a.d BETWEEN day - 27 AND day GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    assert all(abs(got[park, day] - n) <= 0.05 * n for park, day, n in exact)


def test_any_range_of_days_from_the_summary(spark):
    stays = [(i, 7, i % 40, at(1 + i % 10, 8), None) for i in range(200)]
    walk_ins, booked, bays = tables(spark, stays, [(1, 7, 77, at(3, 1), None)], [(7, 1, False)])
    summary = usage.daily_visitors(walk_ins, booked, bays)
    want = len({v for _, _, v, t, _ in stays if 2 <= t.day <= 4}) + 1
    assert round(usage.visitors_between(summary, date(2024, 5, 2), date(2024, 5, 4)).first()["visitors"]) == want


def test_published_counts_hide_small_groups(spark):
    hour = [(i, 7, i, at(1, 8, i), None) for i in range(3)]                 # three vehicles in an hour
    day = [(10 + i, 7, 50, at(1, 10 + i), None) for i in range(4)] + [(20, 7, 51, at(1, 20), None), (21, 7, 52, at(1, 21), None)]
    month = [(30, 7, 60, at(5, 8), None), (31, 7, 61, at(6, 8), None), (32, 7, 62, at(7, 8), None)]
    rest = [(40, 8, 1, at(1, 8), None), (41, 8, 2, at(1, 8), None)]
    got = usage.publish_stay_counts(*tables(spark, hour + day + month + rest + hour, [], [(7, 1, False), (8, 2, False)]), k=3)
    assert {tuple(r) for r in got.collect()} == {
        (1, "hour", at(1, 8), 3, 3), (1, "day", at(1, 0), 6, 3), (1, "month", at(1, 0), 3, 3), (2, None, at(1, 0), 2, 2)}


def true_numbers(root, since, until):
    return duck(root).sql(f"""
        WITH hours AS (SELECT location_id, unnest(generate_series(TIMESTAMP '{since}', TIMESTAMP '{until}', INTERVAL 1 HOUR)) AS hour
                       FROM parking_locations),
             stays AS (SELECT location_id, space_id, time_in, time_out FROM parking_occupancy JOIN parking_spaces USING (space_id)
                       WHERE is_disabled = false)
        SELECT h.location_id, hour, count(DISTINCT space_id) FROM hours h LEFT JOIN stays s ON s.location_id = h.location_id
         AND time_in <= hour AND (time_out IS NULL OR time_out > hour) GROUP BY ALL""").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_week_before(spark, folder):
    root = data_dir(folder)
    got = {(r[0], r[1]): r[2] for r in queries.forecast_occupancy(spark, root).collect()}
    first, last = min(h for _, h in got), max(h for _, h in got)
    true = {(park, hour): n for park, hour, n in true_numbers(root, first - timedelta(days=7), last)}
    off = sum((expected - true[key]) ** 2 for key, expected in got.items())
    repeated = sum((true[park, hour - timedelta(days=7)] - true[park, hour]) ** 2 for park, hour in got)
    assert last - first == timedelta(hours=167) and all(e >= 0 for e in got.values()) and off < repeated


def test_forecast_ignores_everything_later(spark):
    t = load_tables(spark, data_dir("sf0.01"), ["parking_occupancy", "parking_spaces", "parking_locations"])
    stays, bays, parks = t.values()
    as_of = datetime(2024, 6, 10)
    known = F.when(F.col("time_out") < F.lit("2024-06-10").cast("timestamp_ntz"), F.col("time_out"))
    earlier = stays.where("time_in < timestamp_ntz'2024-06-10'").withColumn("time_out", known)
    a, b = (sorted(map(tuple, usage.forecast_occupancy(s, bays, parks, as_of).collect())) for s in (stays, earlier))
    assert [r[:2] for r in a] == [r[:2] for r in b] and all(abs(x[2] - y[2]) < 1e-9 for x, y in zip(a, b))
