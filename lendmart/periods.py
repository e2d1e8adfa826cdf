"""Reporting calendar: default dates that can be overridden through job arguments."""

from datetime import date

# Date range of the monthly reports. Snapshot dates after the reporting date are treated as placeholders.
HISTORY_START = date(2023, 1, 1)
REPORTING_DATE = date(2025, 3, 31)

LAST_BACKFILL_MONTH = date(2024, 12, 1)
BASELINE_YEAR = 2023
BACKTEST_YEAR = 2024

# Models are trained on applications before this date and score the rest.
TRAINING_END = date(2024, 7, 1)

# Incremental jobs run a full load of records that arrived before the first date and load the rest in batches.
FIRST_DELIVERY_DATE = date(2024, 7, 1)
SECOND_DELIVERY_DATE = date(2025, 1, 1)

# Customers with no outstanding balance whose latest record arrived before this date are eligible for erasure.
DORMANT_BEFORE = date(2024, 7, 1)
