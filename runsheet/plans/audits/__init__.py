"""Data quality audits for the feed, the staged batches and the stored star schema."""
