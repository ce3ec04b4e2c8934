"""Readers for the inputs of the ad-log jobs."""
