"""DataFrame operators: file frame marking and field binding, size-checked lookup joins, layout helpers."""
