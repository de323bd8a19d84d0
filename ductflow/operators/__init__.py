"""DataFrame transformations, independent of table storage and paths."""
