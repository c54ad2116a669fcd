"""DataFrame operators of the transfer model."""
