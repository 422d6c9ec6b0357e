"""DataFrame-to-DataFrame steps of the incident jobs."""
