"""Jobs that insert and upsert incoming rows and maintain derived tables."""
