"""DataFrame operators: splits, features, profiles, neighbour joins, metrics and trial analysis."""
