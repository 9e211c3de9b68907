"""End-to-end jobs that compose operators over stored tables."""
