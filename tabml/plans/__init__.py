"""DataFrame transformations for the advert, incident and digit workloads."""
