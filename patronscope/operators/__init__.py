"""DataFrame transformations and model fitting."""
