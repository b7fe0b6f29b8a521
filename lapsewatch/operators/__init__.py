"""DataFrame transformations. Dates may be passed as date values or yyyyMMdd strings."""
