"""Table-level operators: joins, feature rows, the click model, ranking and merges."""
