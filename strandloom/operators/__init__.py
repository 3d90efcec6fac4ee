"""DataFrame transformations used to build jobs, streams and plans."""
