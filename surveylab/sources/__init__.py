"""Sources and sinks: declared-schema table reads, CSV, model bundles."""
