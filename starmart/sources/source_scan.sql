SELECT * FROM raw_lineitem
