"""Sources and sinks for order data: input tables, CSV files, reporting tables and sample data."""
