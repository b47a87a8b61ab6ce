"""Readers for the shop's text exports, Avro exports and stored tables."""
