"""DataFrame-to-DataFrame transformations that operate on columns, independent of storage paths."""
