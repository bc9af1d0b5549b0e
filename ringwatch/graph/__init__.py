"""DataFrame-based graph representations and algorithms."""
