"""Preparation of training text: copies, boilerplate, leaks, quality, toxicity, licences, packing."""
