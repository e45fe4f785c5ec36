"""DataFrame -> DataFrame transformations behind the jobs."""
