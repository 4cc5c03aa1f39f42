"""Shared CTEs used by the reference SQL of multiple queries."""
