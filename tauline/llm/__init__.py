"""Text and embedding preprocessing for LLM training: filtering, deduplication, tokenization and packing."""
