SELECT * EXCLUDE (vehicle) FROM {{denial_dataset}}
