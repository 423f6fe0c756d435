"""Graph-based approximate nearest neighbour search by inner product."""
