"""Model wiring, stored layers and batch jobs."""
