"""Sources and sinks: stored tables, CSV export lines, JSON payloads, run log."""
