"""The wrangling jobs, one module per feed; each query takes (spark, data_dir)."""
