"""End-to-end queries and jobs.  Each public query takes (spark, tables_dir)."""
