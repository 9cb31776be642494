SELECT * FROM line_fact
