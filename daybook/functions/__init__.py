"""Column expressions shared by the operators: parsing, scaling, nesting and text checks."""
