"""Runnable jobs: each reads the tables under a folder and runs one report."""
