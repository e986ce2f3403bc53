"""DataFrame -> DataFrame models of the shop warehouse."""
