"""DataFrame-to-DataFrame operators on panel tables."""
