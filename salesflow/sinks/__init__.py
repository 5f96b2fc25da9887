"""Writers: Parquet overwrite, dated quarantine sets, warehouse tables, append logs."""
