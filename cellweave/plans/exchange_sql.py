"""DuckDB reference queries for the file exchange jobs. A round trip returns its input unchanged."""

PARQUET_ROUND_TRIP_SQL = "SELECT * FROM positions"

CSV_ROUND_TRIP_SQL = "SELECT * FROM connections"
