"""Runnable jobs: each reads the stored tables under a folder and runs one operator."""
