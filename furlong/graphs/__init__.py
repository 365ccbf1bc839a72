"""Graph jobs over races and pedigrees: rivalries, groups, rankings and identity resolution."""
