"""Machine learning models trained on the star schema."""
