"""Incrementally update stored tables with new, late-arriving and corrected records, avoiding a full rebuild."""
