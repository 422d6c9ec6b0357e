"""MLlib models: decision trees, random forests, k-means and a feed-forward network."""
