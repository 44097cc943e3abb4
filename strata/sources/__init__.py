"""Sources and sinks: files, JDBC, paged and keyed REST fetches."""
