"""Writers for partitioned tables and their catalog registration."""
