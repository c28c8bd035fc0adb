"""Readers and writers: Parquet tables, CSV ingest with quarantine, and the
zone model table."""
