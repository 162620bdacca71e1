"""Readers for telemetry tables, event-log folders and metric CSV files."""
