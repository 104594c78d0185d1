"""Generic DataFrame operators, parameterised by column name, with no market-specific logic."""
