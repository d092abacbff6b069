"""Sinks: batch logs keyed by batch id, latest-value resolution, error policies."""
