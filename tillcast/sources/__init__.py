"""Table sources and sinks: stored tables, uploads, versions, results and synthetic data."""
