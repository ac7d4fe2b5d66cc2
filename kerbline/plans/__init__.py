"""Scheduled jobs that load an environment's data from landing folders through to gold tables."""
