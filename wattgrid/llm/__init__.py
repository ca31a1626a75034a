"""Text-corpus jobs for preparing language-model training data."""
