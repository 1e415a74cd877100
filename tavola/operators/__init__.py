"""DataFrame -> DataFrame operators. Each takes the raw or clean tables it
needs and returns a lazy DataFrame; none collects data to the driver."""
