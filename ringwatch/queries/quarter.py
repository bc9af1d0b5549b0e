"""Default reporting quarter for the built-in queries. Each query accepts other dates as arguments."""

from datetime import datetime, timezone

SECOND_MONTH_START = datetime(2025, 2, 1, tzinfo=timezone.utc)
LAST_MONTH_START = datetime(2025, 3, 1, tzinfo=timezone.utc)
QUARTER_END = datetime(2025, 4, 1, tzinfo=timezone.utc)
