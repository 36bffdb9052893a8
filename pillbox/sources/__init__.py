"""Readers for the stored tables and the raw logs, and the sinks the jobs write to."""
