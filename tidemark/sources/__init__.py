"""Readers, sinks, catalog registration and compaction for the lake's layers."""
