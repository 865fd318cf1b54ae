"""Models trained on the feeds, and scoring with user-supplied models."""
