"""DataFrame operators of the three jobs."""
