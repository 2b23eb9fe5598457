"""Star schema maintenance: dimension merges, fact loads, corrections and summaries."""
