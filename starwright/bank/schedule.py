"""Default load times for jobs."""

from datetime import UTC, datetime, timedelta

from starwright.sources.feeds import successive_loads

JANUARY = datetime(2024, 1, 1, tzinfo=UTC)
FEBRUARY = datetime(2024, 2, 1, tzinfo=UTC)
MARCH = datetime(2024, 3, 1, tzinfo=UTC)

MONTHLY_LOADS = successive_loads(JANUARY, FEBRUARY, MARCH)
LOAD_TIME = MARCH

# A row that arrives more than this long after its event time counts as late.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

# The customers' local time zone. The warehouse uses UTC day boundaries.
LOCAL_ZONE = "Asia/Tokyo"
