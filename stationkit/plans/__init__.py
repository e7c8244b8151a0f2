"""Complete jobs over a data folder of Parquet tables."""
