"""DataFrame transformations that perform no I/O apart from their own checkpoints."""
