"""Column builders: scalar derivations and bet pricing rules."""
