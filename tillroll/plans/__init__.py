"""Runnable jobs: each reads the store from a folder and returns one result."""
