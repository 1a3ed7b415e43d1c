"""linkgauge functions."""
