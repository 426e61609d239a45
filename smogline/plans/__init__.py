"""End-to-end jobs (which write their tables) and the named queries built on them."""
