"""DataFrame operators: feed versioning, cleaning, features, clustering and profiles."""
