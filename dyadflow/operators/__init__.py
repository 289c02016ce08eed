"""DataFrame -> DataFrame operators of the early-warning flow."""
