"""The data lake: its layout, and the jobs that load, update and protect the master tables."""
