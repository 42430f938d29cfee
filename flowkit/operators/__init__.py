"""DataFrame operators: keyed and global aggregation, joins, set operations,
ordering, sampling, partition layout and user-code escape hatches."""
