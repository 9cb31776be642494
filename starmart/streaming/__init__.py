"""Structured Streaming jobs that keep the line fact, order totals and sales report current."""
