"""Change data capture (CDC) for claims: merging updates and deletes, and querying their history."""
