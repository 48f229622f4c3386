"""DataFrame -> DataFrame operators: evaluation, routing, metrics, marts, profiles."""
