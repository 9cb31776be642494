"""Wiring of the models into builds, publishing and runnable jobs."""
