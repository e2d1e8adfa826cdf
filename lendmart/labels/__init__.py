"""Loan default labels, default dates and threshold sensitivity analysis."""
