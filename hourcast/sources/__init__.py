"""Raw feed ingestion, data cleaning and table maintenance."""
