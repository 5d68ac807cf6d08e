"""DataFrame -> DataFrame operators of the drought and weather mart."""
