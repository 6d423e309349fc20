"""Sources and sinks: CSV lines and files, JDBC tables, catalog tables,
SQL text and JSON records."""
