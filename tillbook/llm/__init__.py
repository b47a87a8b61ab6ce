"""Prepare language model training data from web pages and documents."""
