"""Models trained on the event logs."""
