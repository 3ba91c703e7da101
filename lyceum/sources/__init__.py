"""Reading and writing tables; CSV and roster ingestion."""
