"""Typed readers and writers: Parquet tables and the vendor's GBK text files."""
