"""Whole jobs and entry points that run a report over a folder of tables."""
