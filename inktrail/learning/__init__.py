"""Models trained on edit histories and links."""
