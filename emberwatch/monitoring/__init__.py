"""Analyses of process and application metrics, standalone or joined with event logs."""
