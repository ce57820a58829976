"""Sources and sinks: header CSV files and the raw order-feed export."""
