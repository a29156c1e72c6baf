"""DataFrame transformations for each step of the daily job, with no I/O."""
