"""DataFrame operators: grid spatial joins, dissolves, connected components, latest-version merges, writes."""
