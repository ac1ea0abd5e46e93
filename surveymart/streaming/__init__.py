"""Restartable streams that update the warehouse and live metrics as pages and submissions arrive.

An edit may arrive months after the original submission, so no watermark could safely evict state. Each submission's
history stays in Spark's state store, and a micro-batch looks up only the submissions it contains.
"""
