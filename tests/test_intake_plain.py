"""validate_bookings equals a plain-Python statement of the rules on whole tables."""

import os

import pyarrow.parquet as pq
import pytest

from slotwise.operators import intake
from slotwise.sources.tables import load_table
from tests import plain_intake

COLS = ("request_id", "reason", "name", "phone", "car_brand", "car_model", "service",
        "appointment_date", "additional_info")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("profile", ["api", "feedback", "legacy"])
def test_validation_matches_plain_rules(spark, folder, profile):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [r for r in pq.read_table(os.path.join(root, "booking_requests.parquet")).to_pylist()
            if r["endpoint"] == profile]
    want = {r["request_id"]: plain_intake.validate(r, profile) for r in rows}
    got = intake.validate_bookings(load_table(spark, "booking_requests", root), profile).collect()
    assert len(got) == len(want)
    diffs = []
    for g in got:
        w = want[g.request_id]
        for c in COLS:
            if getattr(g, c) != w[c]:
                diffs.append((g.request_id, c, getattr(g, c), w[c]))
    assert not diffs, diffs[:10]
