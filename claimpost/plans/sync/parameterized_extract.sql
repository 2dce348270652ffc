SELECT * FROM {{query_extract}} WHERE year(loss_date) = 2024 AND contains(insured_name, 'O''')
