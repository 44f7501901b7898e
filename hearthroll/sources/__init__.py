"""Input readers for Parquet microdata, dictionaries, raw delimited lines and target schemas."""
