"""The four source feeds and their readers for CSV files, raw landed lines and Parquet tables."""
