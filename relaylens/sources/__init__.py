"""Sources and sinks: the raw log, the kind lookup and the stored flat table."""
