"""DataFrame transformations. Most take the panel built by `operators.panel` as input."""
