"""Text-corpus preparation: archives, filtering, deduplication, tokenising and chat formatting."""
