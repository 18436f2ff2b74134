"""Column expressions and small array routines shared by the operators."""
