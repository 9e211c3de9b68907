"""Schema definitions, table and raw feed readers, and versioned table storage."""
