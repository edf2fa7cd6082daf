"""DataFrame operators: features, ids, tokens, splits, the network, scoring and pipeline stages."""
