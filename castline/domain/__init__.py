"""Domain definitions: column names, strength classes and row validation rules."""
