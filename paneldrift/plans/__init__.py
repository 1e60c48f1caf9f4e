"""Jobs binding the operators to a folder of tables; each takes (spark, tables_dir)."""
