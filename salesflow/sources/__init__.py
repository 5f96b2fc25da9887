"""Readers for landed invoice data: Parquet tables and header CSV folders."""
