"""Runnable queries and jobs: each takes a session and an archive folder."""
