"""Structured Streaming jobs over trip-event topics: pass-through, windows, sessions, keyed sinks."""
