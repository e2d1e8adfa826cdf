"""Datamart pipeline: ingest CSV sources into bronze, clean them into silver, and build gold features and labels."""
