"""I/O for raw exports and the intermediate tables shared between jobs."""
