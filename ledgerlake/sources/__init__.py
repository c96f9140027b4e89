"""Extract and feed readers, and table storage."""
