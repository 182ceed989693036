"""Recommendation and classification models, each with its own held-out evaluation."""
