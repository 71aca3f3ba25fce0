"""DataFrame transforms: best scores, solve statistics, ranks, row ids, merges, joins, reports, approximations."""
