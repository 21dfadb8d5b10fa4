"""Models trained on historical bills and deliveries."""
