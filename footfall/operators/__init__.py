"""DataFrame transformations that implement the data mining algorithms."""
