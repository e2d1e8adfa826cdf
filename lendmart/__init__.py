"""Point-in-time features, default labels and portfolio reports for a consumer lender, built on Spark."""

__version__ = "0.1.0"
