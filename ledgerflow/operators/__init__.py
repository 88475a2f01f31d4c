"""DataFrame operators: filters, type handling, version ordering and group aggregations."""
