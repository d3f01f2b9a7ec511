"""Sources and sinks: Parquet tables, the raw landing folder, CSV and GeoJSON output."""
