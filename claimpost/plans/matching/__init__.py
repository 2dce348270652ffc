"""Entity resolution for claims, vehicles and insureds with differing keys or spellings."""
