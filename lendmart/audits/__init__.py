"""Data quality audits for records that cleaning and joins silently modify, drop or duplicate."""
