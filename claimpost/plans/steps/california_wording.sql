SELECT policy_number, vin, in_california AS coverage_description FROM {{vehicle_wordings}}
