"""Readers and writers for topics, the raw data lake, snapshots, metric history and stored tables."""
