"""DataFrame transformations: validation, flattening, keyed merges and ordered series."""
