"""The gold layer: a star schema with four dimension tables and three fact tables."""
