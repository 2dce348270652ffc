SELECT * FROM {{acknowledgment_dataset}}
