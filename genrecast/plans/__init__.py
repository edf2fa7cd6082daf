"""The jobs: each takes a Spark session and a folder of Parquet tables and returns a DataFrame."""
