"""Business reports on the star schema. Each takes a `Models` instance backed by a warehouse or by raw history."""
