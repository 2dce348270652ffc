SELECT policy_number, vin, elsewhere AS coverage_description FROM {{vehicle_wordings}}
