"""Models trained on change events and staff exports."""
