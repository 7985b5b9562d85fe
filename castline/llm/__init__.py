"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization, packing and search."""
