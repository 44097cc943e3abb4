"""Generic DataFrame operators: relational, nested, history and quality."""
