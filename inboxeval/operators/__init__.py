"""DataFrame -> DataFrame transforms.  Each adds or derives columns with built-in functions only."""
