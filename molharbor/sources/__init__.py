"""Readers for the publisher's feed and for Parquet tables."""
