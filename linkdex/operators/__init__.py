"""DataFrame -> DataFrame operators; none collects data to the Spark driver."""
