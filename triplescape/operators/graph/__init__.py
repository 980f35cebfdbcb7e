"""Graph algorithms. A graph is a vertex DataFrame with a unique `id` and an edge DataFrame with (src, dst)."""
