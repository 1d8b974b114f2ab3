"""Reusable DataFrame transformations. Each handles any number of instruments or files in one job."""
