"""Structured Streaming jobs that keep stored tables correct despite late-arriving or duplicate rows."""
