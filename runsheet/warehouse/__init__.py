"""Warehouse storage and the operations that modify it: loads, recovery and restatements."""
