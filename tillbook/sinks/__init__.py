"""Writers for file exports and incrementally updated tables."""
