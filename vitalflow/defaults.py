"""Default parameters of the ready-to-run queries.

Readings in the bundled tables span 2026-11-01 to 2026-12-31 (UTC), so the
default run day lies inside that span; pass your own ``run_date`` to run
another day.
"""

import datetime as dt

RUN_DATE = dt.date(2026, 12, 15)
TZ = "UTC"
LOOKBACK_DAYS = 2
BACKFILL_FROM = dt.date(2026, 12, 10)
BACKFILL_TO = dt.date(2026, 12, 14)
REPLAY_FROM = dt.date(2026, 12, 13)
REPLAY_TO = dt.date(2026, 12, 15)
LATENESS = "2 hours"
TOP_WORDS = 100
