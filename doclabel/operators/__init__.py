"""DataFrame transformations that work with any column names and any set of classes."""
