"""Streaming versions of the load and the marts. Out-of-order data is supported, and late data is never dropped."""
