"""Coverage limits, deductibles and wording for insured vehicles, and the feed that updates them."""
