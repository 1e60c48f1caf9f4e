"""Column-expression builders: window frames, the bin rule and closed-form p-values."""
