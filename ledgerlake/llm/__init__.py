"""Text corpus preparation for language-model training: scoring, filtering, deduplication, mixing and tokenization."""
