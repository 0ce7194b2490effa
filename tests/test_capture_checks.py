"""Capture validation on made-up bodies: one reason per capture, in check order."""

import datetime as dt

from shelfspark.sources import captures as C
from shelfspark.sources.tables import CAPTURES

T0 = dt.datetime(2026, 5, 1)

# Made-up response bodies for the test, including deliberately broken ones.
BODIES = [
    (1, 503, None, "http_status"),
    (2, 404, "<html>not found</html>", "http_status"),
    (3, 200, None, "no_body"),
    (4, 200, "", "no_body"),
    (5, 200, '{"a": 1} trailing', "bad_json"),
    (6, 200, '{"a": NaN}', "bad_json"),
    (7, 200, "\ufeff[1, 2", "bad_json"),
    (8, 200, "\ufeff{\"ok\": true}", None),
    (9, 200, '[{"a": "x"}]', None),
    (10, 200, "<html><body>cut", "truncated_html"),
    (11, 200, "<HTML><BODY>x</BODY></HTML>", None),
    (12, 200, " {not checked as json}", None),
    (13, 200, "plain text", None),
    (14, 200, "\ufeff<html>no end", None),
]


def test_reasons(spark):
    rows = [(cid, "s", f"u{cid}", "", "GET", status, T0, T0, body) for cid, status, body, _ in BODIES]
    rows.append(rows[4])  # the log repeats a capture whole
    checked = C.capture_checks(spark.createDataFrame(rows, CAPTURES))
    got = {r["capture_id"]: r["reason"] for r in C.quarantine(checked).collect()}
    assert got == {cid: reason for cid, _, _, reason in BODIES if reason}
    usable = {r["capture_id"] for r in C.usable_captures(checked).collect()}
    assert usable == {cid for cid, _, _, reason in BODIES if not reason}
