"""Data sources and sinks: tables, topics, the landing zone, file ledger and model registry."""
