"""Table writes: partitioned appends, replaces, views, truncation and keyed loads."""
