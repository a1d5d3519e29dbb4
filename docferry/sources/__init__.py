"""Sources and sinks: document exports, CSV extracts, the run store."""
