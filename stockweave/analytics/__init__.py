"""Read-only analyses of feeds, the catalog, the stock log and past runs."""
