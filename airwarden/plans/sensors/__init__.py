"""Queries on individual sensors and on the fleet."""
