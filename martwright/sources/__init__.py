"""Data sources and sinks: the landing zone, raw layer, persisted tables and shared scratch storage."""
