"""Column expressions used by the operators: access-entry parsing, scoring
arithmetic and alert-line text. All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python in the plan."""
