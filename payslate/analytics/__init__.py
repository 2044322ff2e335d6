"""Pay, contribution, workforce and absence reports based on the declaration's business rules."""
