"""Catalog helpers (views, CTAS, external tables) and partitioned-table maintenance."""
