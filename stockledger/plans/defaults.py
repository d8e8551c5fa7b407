"""Default dates, users and filters for the built-in jobs."""

from datetime import date, datetime

REPORT_DATE = date(2025, 6, 30)
HALF_YEAR_START = date(2025, 1, 1)
TRADING_YEAR_START = date(2024, 7, 1)
LAST_YEAR_END = date(2024, 12, 31)
LAST_QUARTER_END = date(2025, 3, 31)

# Refreshes run at 23:00.
APRIL_CLOSE = datetime(2025, 4, 30, 23)
MAY_CLOSE = datetime(2025, 5, 31, 23)
JUNE_CLOSE = datetime(2025, 6, 30, 23)
MONTHLY_RUNS = (MAY_CLOSE, JUNE_CLOSE)
TEN_DAILY_RUNS = (
    MAY_CLOSE,
    datetime(2025, 6, 10, 23),
    datetime(2025, 6, 20, 23),
    JUNE_CLOSE,
)
# (run time, overlap days) pairs: one quarter of scheduled runs followed by a backfill.
QUARTER_WITH_BACKFILL = (
    (APRIL_CLOSE, 30),
    (MAY_CLOSE, 30),
    (datetime(2025, 6, 20, 23), 30),
    (JUNE_CLOSE, 30),
    (JUNE_CLOSE, 365),
)

ADMINISTRATOR = "00000000-0000-4000-8000-000000000001"
AREA_MANAGER = "00000000-0000-4000-8000-000000000002"

WATCHED_STORES = ("100010001", "100010004", "100010006", "100010009")
WATCHED_CATEGORIES = ("Home", "Toys", "Beauty")
WATCHED_SUB_CATEGORIES = ("Cushions", "Plush", "Storage", "Accessories")
WATCHED_CODE = "3_b"
