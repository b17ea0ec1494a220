"""Open and closed periods of car parks against rows worked out by hand."""

from datetime import datetime

from bayline.operators.reports import closure_history


def test_closure_history(spark):
    # Requests made up for the test, one of them cut off and one delivered twice.
    path, day = "/api/admin/locations/%s", [datetime(2024, 5, d, 9) for d in range(1, 9)]
    log = [(1, day[0], path % "1/status", '{"action":"close","reason":"","notes":"ice"}'),
           (2, day[0], path % "1/enable", None), (2, day[0], path % "1/enable", None),
           (3, day[1], path % "1/status", '{"action":"paint"}'),
           (4, day[2], path % "1/disable", '{"reason":"Flood"}'),
           (5, day[3], path % "1/disable", '{"reason":"Fl'),
           (6, day[4], path % "2/status", '{"action":"event"}'),
           (7, day[5], path % "9/enable", None),
           (8, day[6], path % "1/disable", None)]
    log = spark.createDataFrame([(s, t, "PUT", p, b) for s, t, p, b in log],
                                "seq long, received_at timestamp_ntz, method string, path string, body string")
    parks = spark.createDataFrame([(1,), (2,)], "location_id long")
    assert sorted(tuple(r) for r in closure_history(log, parks).collect()) == [
        (1, 1, day[0], day[0], True, "Administrative closure (ice)"), (2, 1, day[0], day[2], False, None),
        (4, 1, day[2], day[6], True, "Flood"), (6, 2, day[4], None, False, "Event access only"),
        (8, 1, day[6], None, True, None)]
