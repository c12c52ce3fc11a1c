"""Sources and sinks: split files, the field catalog, the feed, rule files."""
