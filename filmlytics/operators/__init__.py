"""DataFrame -> DataFrame steps of the film jobs."""
