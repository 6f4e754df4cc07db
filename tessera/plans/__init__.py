"""Complete jobs over a folder of Parquet tables, one function per report."""
