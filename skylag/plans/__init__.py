"""Flight and weather business logic, implemented as transformations of cleaned DataFrames."""
