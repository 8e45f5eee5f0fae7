"""DataFrame-to-DataFrame operators. Each works the same on a batch DataFrame and on one
micro-batch of a stream."""
