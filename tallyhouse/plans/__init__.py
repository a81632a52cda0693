"""DataFrame transformations for each layer. Nothing in this package writes a table."""
