"""Entity resolution for master data: find business IDs that refer to the same person or company."""
