SELECT *, concat(model_year, ' ', make, ' ', model) AS vehicle FROM vehicles
