"""Machine learning models trained on the graph. Each is evaluated only on held-out rows."""
