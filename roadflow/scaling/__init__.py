"""Joins, ordered scans and ranking that stay parallel under data skew."""
