"""DataFrame transformations for decoding, comparing, merging and validating records."""
