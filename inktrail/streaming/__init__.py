"""Structured Streaming jobs whose results stay exact despite redelivery, late data and restarts."""
