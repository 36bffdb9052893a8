"""Structured Streaming jobs: the chat webhook stream and the telemetry summary."""
