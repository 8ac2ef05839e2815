"""Sources and sinks: raw tables, CSV and JSON landing, JDBC and versioned tables."""
