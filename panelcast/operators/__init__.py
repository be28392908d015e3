"""DataFrame transformations that are independent of storage paths and specific datasets."""
