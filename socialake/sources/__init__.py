"""Sources and sinks: raw tables, bronze CSV, lake Parquet layers, warehouse tables and files."""
