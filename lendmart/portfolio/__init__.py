"""Loan portfolio reports.

The reports read the silver ledger, which has one row per loan and date, so the number of dates bounds the size of
each per-loan window. Per-customer and per-month metrics are pre-aggregated before the shuffle.
"""
