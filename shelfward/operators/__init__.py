"""DataFrame-to-DataFrame transformations, independent of file I/O and storage layout."""
