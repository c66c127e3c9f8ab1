"""DataFrame operators: corpus preparation, entropy, mining and checks."""
