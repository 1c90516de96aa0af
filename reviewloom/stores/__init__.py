"""Stored tables that are updated incrementally from new deliveries instead of being rebuilt."""
