"""End-to-end batch jobs: each reads the tables it needs from a folder and returns its result."""
