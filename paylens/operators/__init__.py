"""DataFrame transformations and their fitted parameters."""
