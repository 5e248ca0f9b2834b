"""Training, persistence, inference and evaluation for the motion and weather models."""
