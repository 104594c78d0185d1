"""Jobs that load raw feeds into clean tables and report on data quality."""
