"""Data sources: snapshots, the warehouse, landing files and the paginated API."""
