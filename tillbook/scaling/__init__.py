"""Skew-tolerant distributed operations that produce exact results."""
