"""linkgauge operators."""
