"""Structured Streaming jobs. Each resumes after a restart without data loss or double counting."""
