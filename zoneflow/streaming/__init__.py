"""Structured Streaming jobs: landmark windows with lateness, feed landing, enrichment,
the trace stream join and the latest-results table."""
