"""Table operators: the DataFrame transformations that jobs are composed of."""
