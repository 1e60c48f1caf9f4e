SELECT * FROM featured_table
