"""Principal component analysis of tall matrices: exact for narrow matrices, iterative for wide sparse ones."""
