SELECT * FROM structured_table
