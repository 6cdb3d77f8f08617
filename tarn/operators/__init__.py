"""DataFrame-to-DataFrame transformations, independent of the data lake's directory layout."""
