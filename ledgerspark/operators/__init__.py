"""DataFrame transformations used by jobs and reports. None of them modifies a table."""
