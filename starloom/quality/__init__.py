"""Data quality checks for constraints Parquet does not enforce and for shop-to-warehouse drift."""
