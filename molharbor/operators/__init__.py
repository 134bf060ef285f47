"""DataFrame transformations. They do not read sources or publish tables."""
