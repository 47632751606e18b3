"""Column expressions for wall-clock timestamps, strict casts, JSON paths, distances, units and text."""
