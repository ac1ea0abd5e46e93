"""Read-only data quality audits that report feed errors and rows that a load silently drops or duplicates."""
