"""Sources and sinks: declared-schema table readers, topic folders and CSV."""
