SELECT * FROM base_table
