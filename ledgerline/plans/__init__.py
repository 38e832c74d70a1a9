"""Jobs that compose the operators with reads, writes and commits."""
