"""End-to-end batch jobs over a catalog folder (tables named ``<table>.parquet``)."""
