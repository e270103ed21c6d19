"""Models built from the curated tables. Each aggregates the calls once and trains on the result."""
