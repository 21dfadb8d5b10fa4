"""DataFrame transformations used to compose the jobs."""
