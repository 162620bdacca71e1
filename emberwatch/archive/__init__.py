"""Inspect, repair and migrate indexed documents and recorded bulk requests."""
