"""Data sinks: catalog tables and views, CSV extracts and dashboard documents."""
