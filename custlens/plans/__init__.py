"""Batch jobs of the three workflows (sales, cleansing, members)."""
