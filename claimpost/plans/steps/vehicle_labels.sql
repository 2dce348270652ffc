SELECT vehicle, count(*) AS row_count FROM {{labeled_vehicles}} GROUP BY vehicle
