"""Schema-generic DataFrame -> DataFrame operators.  Column names are arguments; nothing collects data."""
