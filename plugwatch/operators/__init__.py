"""DataFrame -> DataFrame steps of the monitoring pipeline."""
