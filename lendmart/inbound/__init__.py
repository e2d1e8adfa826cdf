"""Ingestion of CSV files sent by branches. Each input row holds one file with its own header."""
