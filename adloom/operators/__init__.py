"""DataFrame-to-DataFrame transformations that neither depend on storage paths nor modify tables."""
