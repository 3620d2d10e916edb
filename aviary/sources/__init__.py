"""Readers for the raw inputs: Parquet tables, dump files, feature shards and image listings."""
