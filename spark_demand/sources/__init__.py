"""Readers and writers: raw tables, CSV exports, JDBC order tables, JSON responses, models."""
