"""Jobs of (spark, data_dir): read the raw tables of one folder, run the
operators and, where the job stores a table, write and check it."""
