"""Sources and sinks: tables, feed archives, CSV members, boundaries, message topics, stored tables."""
