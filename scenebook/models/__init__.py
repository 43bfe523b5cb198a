"""Models trained on completed jobs."""
