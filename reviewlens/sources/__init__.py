"""Readers and writers: review tables, TSV sources, CSV reports, feed lines."""
