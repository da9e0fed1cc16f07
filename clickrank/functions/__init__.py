"""Column expressions for stored cells, list text, keys, labels and UTC days."""
