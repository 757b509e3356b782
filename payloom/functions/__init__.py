"""Column expression helpers that use only Spark built-in functions, so they benefit from codegen."""
