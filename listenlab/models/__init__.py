"""Model preprocessing, training, inference and evaluation."""
