"""Logistics analytics: delivery times, seller performance and shipping distances."""
