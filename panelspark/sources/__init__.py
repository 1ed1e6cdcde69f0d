"""Reading, validating and merging panel deliveries; writing predictions."""
