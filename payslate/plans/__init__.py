"""Query plans that compose the operators into the declaration and its intermediate results."""
