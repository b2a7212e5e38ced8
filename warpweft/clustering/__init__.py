"""Co-clustering: partition the rows and columns of a matrix into paired clusters."""
