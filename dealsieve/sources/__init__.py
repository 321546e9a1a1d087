"""Data I/O: explicit schemas, raw CSV and JSON parsing, and restart-safe table writes."""
