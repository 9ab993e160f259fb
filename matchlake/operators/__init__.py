"""DataFrame-to-DataFrame operators over typed matches, lineups, ranges and accounts."""
