"""DataFrame transformations used by the jobs, independent of any storage path."""
