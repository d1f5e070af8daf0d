"""DataFrame -> DataFrame operators over the review tables."""
