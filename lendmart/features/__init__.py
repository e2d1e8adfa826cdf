"""Point-in-time customer features that use no data dated after the as-of date."""
