"""Operators that clean, describe and mix text documents for language-model training."""
