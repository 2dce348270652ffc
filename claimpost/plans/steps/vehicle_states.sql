SELECT policy_number, vin, state FROM {{coverage_pivot}}
