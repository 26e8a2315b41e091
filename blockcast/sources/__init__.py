"""Sources: Parquet input tables, ZIP archives of CSV deliveries, listing pages, meter sheets
and wide traffic tables."""
