"""Structured Streaming jobs. Each maintains a persistent table and can be stopped and restarted."""
