"""Column builders: every function returns a ``Column`` that stays inside codegen."""
