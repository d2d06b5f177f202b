"""Text corpus preparation for language-model training: filtering, deduplication, packing, archiving and search."""
