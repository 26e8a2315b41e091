"""DataFrame-to-DataFrame operators.  Column names are parameters where the same operator
serves population, electricity and traffic panels."""
