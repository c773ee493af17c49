"""Stateful jobs: ingest, load, refresh and retrain, writing Parquet tables."""
