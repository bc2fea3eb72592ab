"""Golden dataset of seven readings with hand-computed expected statistics."""

from tests.support import make_reading

_ROWS = [
    ("r1", "Highway", "Downtown", 10, 60.0, 20.0, "2024-01-01T06:59:59.999999+00:00"),
    ("r1", "Highway", "Downtown", 51, 30.0, 80.0, "2024-01-01T07:00:00+00:00"),
    ("r1", "Street", "Downtown", 31, 20.0, 20.3, "2024-01-01T09:59:59.500000+00:00"),
    ("r2", "Avenue", "Suburb", 0, 90.0, 0.0, "2024-01-01T10:00:00+00:00"),
    ("r2", "Avenue", "Suburb", 6, 70.0, None, "2024-01-01T23:30:00-05:00"),
    ("r3", "Boulevard", None, 40, 40.0, 50.0, "2024-01-02T19:59:59+00:00"),
    ("r3", "Boulevard", None, 40, 40.0, 50.0, "2024-01-02T19:59:59+00:00"),
]
READINGS = [dict(zip(make_reading(), ("s1", *row), strict=True)) for row in _ROWS]

EXPECTED_SNAPSHOTS = {
    "zone_stats": [
        ("Downtown", 92 / 3, 40.1),
        ("Suburb", 3.0, 0.0),
        (None, 40.0, 50.0),
    ],
    "road_stats": [
        ("r1", "Highway", 45.0),
        ("r1", "Street", 20.0),
        ("r2", "Avenue", 80.0),
        ("r3", "Boulevard", 40.0),
    ],
    "congestion_stats": [("Downtown", 2), (None, 2)],
}
# 73.67 is truncated; speed is the mean of per-road means, not of all readings (50.0); the null zone is counted.
EXPECTED_DASHBOARD = (73, 46.25, 3, 2)
