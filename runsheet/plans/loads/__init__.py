"""End-to-end loads from CSV files to the fact table, with rollback and replay."""
