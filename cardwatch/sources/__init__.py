"""Sources and sinks: message envelopes, stored tables, JDBC."""
