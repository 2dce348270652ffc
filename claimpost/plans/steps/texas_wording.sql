SELECT policy_number, vin, in_texas AS coverage_description FROM {{vehicle_wordings}}
