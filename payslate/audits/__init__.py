"""Audits that trace a declaration's silent omissions, double counting and ambiguous values back to the input data."""
