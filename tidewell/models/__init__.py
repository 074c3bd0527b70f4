"""Models fitted to the stored signals and the well feed."""
