"""End-to-end jobs: building, serving and retraining the recommender."""
