"""DataFrame transformations, independent of file paths and the storage layer."""
