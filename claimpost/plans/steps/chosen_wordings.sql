SELECT policy_number, vin, state, wording FROM {{coverage_wording}}
