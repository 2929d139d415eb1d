"""DataFrame operators: listings, lookups, mutations and ordered replay."""
