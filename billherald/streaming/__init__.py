"""Structured Streaming jobs. All jobs retain late-arriving rows and resume after a restart."""
