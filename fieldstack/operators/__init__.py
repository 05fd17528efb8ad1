"""DataFrame -> DataFrame building blocks. Operators never read tables themselves."""
