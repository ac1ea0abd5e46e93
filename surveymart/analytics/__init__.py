"""Statistics and models over the submission archive."""
