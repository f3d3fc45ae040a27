"""Readers and writers for dump files, input tables, per-file stores and merged tables."""
