"""Feature and source monitoring: distributions, drift and predictive power for default."""
