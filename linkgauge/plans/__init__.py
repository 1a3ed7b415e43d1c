"""linkgauge plans."""
