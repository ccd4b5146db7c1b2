"""Connectors: landed topics, the purchase JSON codec, shop requests and
the points-store change log."""
