"""Jobs built from the operators: the whole-history build, scheduled cycles, replays and rebuilds."""
