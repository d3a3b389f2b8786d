"""DataFrame transformations over order lines. Publishing the results is handled by `plans`."""
