"""Operators that transform scheduler events and metrics into documents, reports and bulk batches."""
