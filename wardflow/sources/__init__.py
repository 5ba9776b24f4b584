"""Readers, writers and stored tables. All locations are Hadoop-compatible paths or URIs."""
