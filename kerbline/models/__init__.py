"""Models trained on the traffic counts."""
