"""Data sources and sinks: stages, file formats, exports and scratch storage."""
