"""Training, scoring, explaining and storing the forecast models."""
