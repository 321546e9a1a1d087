"""MLlib model training, scoring, packaging and tracking."""
