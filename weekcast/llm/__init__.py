"""Corpus operators: archive, clean, deduplicate, mix, score and tokenise text for language-model training."""
