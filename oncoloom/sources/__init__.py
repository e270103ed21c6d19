"""Data sources and sinks: the landing area and the curated store."""
