"""Queries that ingest, validate and store readings."""
