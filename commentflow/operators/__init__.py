"""DataFrame operators: each takes and returns DataFrames, for tables and
(where stateless) streams alike."""
