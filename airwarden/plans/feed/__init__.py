"""Queries on published alerts."""
