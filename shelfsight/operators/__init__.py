"""DataFrame -> DataFrame operators of the stock-out pipeline."""
