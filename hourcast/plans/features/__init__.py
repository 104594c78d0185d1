"""Feature engineering jobs that turn cleaned feeds into model inputs."""
