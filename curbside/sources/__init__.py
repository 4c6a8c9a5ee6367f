"""Sources and sinks: CSV landing folders, raw and curated Parquet, typed
catalog tables, views and load reports."""
