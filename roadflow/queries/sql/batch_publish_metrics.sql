SELECT *, TIMESTAMP '2024-01-31 00:00:00' AS processing_time FROM lake_snapshots
