"""Recommendation, classification and clustering models, with distributed training and scoring in MLlib."""
